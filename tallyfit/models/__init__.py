"""Additive group-effect models, their tuning, and the learners built on top of them."""
