"""Generic DataFrame transformations that are independent of the conflict event domain."""
