"""Specifications for additive models: the training mean plus one effect per key.

Effects are fitted once, in order, each on the residuals of the mean and all earlier effects.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Stage:
    """One key's effect: the sum of residuals per key value, divided by ``row count + penalty``.

    Attributes:
        key: The column to group by. Nulls form their own group.
        penalty: Shrinks the effects of small groups towards zero. ``None`` means that no penalty
            could be selected, and makes the effects null.
        fit_on_test: Whether to fit on the test rows. Scores are then in-sample and overoptimistic.
        adds_back: Earlier keys whose effect is added to this stage's residual, not subtracted.
    """

    key: str
    penalty: float | None = 0.0
    fit_on_test: bool = False
    adds_back: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.penalty is not None and self.penalty < 0:
            raise ValueError(f"the penalty of {self.key!r} is negative")


@dataclass(frozen=True)
class ModelSpec:
    """A model's stages and its train/test split.

    Attributes:
        stages: The effects, in fitting order.
        train: A SQL predicate that selects the training rows.
        test: A SQL predicate that selects the test rows.
        strict: If true, an unseen key value yields a null prediction, which propagates to every
            later effect and score that uses the row. Otherwise unseen values contribute 0.
    """

    stages: tuple[Stage, ...] = ()
    train: str = "NOT is_test"
    test: str = "is_test"
    strict: bool = False

    def __post_init__(self) -> None:
        for i, stage in enumerate(self.stages):
            earlier_keys = self.keys[:i]
            if stage.key in earlier_keys:
                raise ValueError(f"{stage.key!r} has two stages")
            if not set(stage.adds_back) <= set(earlier_keys):
                raise ValueError(
                    f"{stage.key!r} adds back a key that is not fitted before it"
                )

    @classmethod
    def of(cls, keys: Sequence[str], penalty: float = 0.0, **options) -> "ModelSpec":
        """Create a spec that fits every effect on the training rows with the same penalty."""
        return cls(tuple(Stage(key, penalty) for key in keys), **options)

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns, in fitting order."""
        return tuple(stage.key for stage in self.stages)

    def first(self, n_stages: int) -> "ModelSpec":
        """Return a copy of this spec with only the first ``n_stages`` stages."""
        return replace(self, stages=self.stages[:n_stages])
