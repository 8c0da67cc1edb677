"""Configuration settings for all jobs."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, replace
from datetime import date
from pathlib import Path


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a tree-based candidate ('rf', 'gb' or 'xgb'). None means use the model's default.

    ``row_share`` is the fraction of rows sampled per tree, and ``feature_share`` the fraction of features per split.
    A random forest has no learning rate, and by default considers sqrt(n_features) features per split.
    """

    model: str
    trees: int | None = None
    learning_rate: float | None = None
    depth: int | None = None
    row_share: float | None = None
    feature_share: float | None = None


TREE_DEFAULTS = {
    "rf": TreeSettings("rf", depth=6, row_share=1.0),
    "gb": TreeSettings(
        "gb", learning_rate=0.1, depth=3, row_share=1.0, feature_share=1.0
    ),
    "xgb": TreeSettings(
        "xgb", learning_rate=0.05, depth=5, row_share=0.9, feature_share=0.9
    ),
}


@dataclass(frozen=True)
class Settings:
    """Feature, label, training and table settings. Holds no credentials; sites and sensors are defined in tables."""

    # Features.
    lookback_days: int = 8
    fill_limit_hours: int = 2
    average_windows: tuple[int, ...] = (3, 5, 7)
    # Path to the output of feature_table_build. If set, jobs read it instead of recomputing features from raw history.
    feature_table: str | None = None

    # Resampling at non-hourly intervals.
    step_minutes: tuple[int, ...] = (30, 180)
    fill_limit_steps: int = 2

    # The cutoff label is 1 up to freezing_until and from freezing_since onward.
    freezing_until: date = date(2025, 4, 1)
    freezing_since: date = date(2025, 10, 26)

    # The season label: first and last (month, day) of every winter, plus individual dates that also count as winter.
    season_start: tuple[int, int] = (11, 1)
    season_end: tuple[int, int] = (4, 2)
    special_dates: tuple[date, ...] = (date(2025, 10, 27),)

    # Training. The training window ends on training_end, which defaults to the latest day with features.
    training_days: int = 365
    training_end: date | None = None
    excluded_features: tuple[str, ...] = ()
    test_share: float = 0.2
    seed: int = 42
    folds: int = 5
    candidates: tuple[str, ...] = ("logreg", "svm_rbf", "rf", "gb", "xgb")
    trees: int = 400
    tree_models: tuple[TreeSettings, ...] = ()
    shuffles: int = 10

    # Hyperparameter search for tree models: the end date of its window, and the configurations to evaluate.
    search_end: date = date(2025, 10, 27)
    trials: tuple[TreeSettings, ...] = (
        TreeSettings("rf"),
        TreeSettings("gb"),
        TreeSettings("xgb"),
        TreeSettings("rf", trees=100),
        TreeSettings("gb", trees=100),
        TreeSettings(
            "xgb",
            trees=100,
            learning_rate=0.2,
            depth=3,
            row_share=0.7,
            feature_share=0.7,
        ),
    )

    # Site bucket counts for new tables: in total for tables with few rows per site, and per day or week for the rest.
    site_buckets: int = 16
    buckets_per_period: int = 1

    # Streaming: the maximum input size per micro-batch, and the number of batches for a single-file table.
    batch_bytes: int = 4 << 30
    batches_per_file: int = 3

    def __post_init__(self) -> None:
        minimums = {
            "fill_limit_hours": 0,
            "fill_limit_steps": 0,
            "training_days": 0,
            "folds": 2,
        }
        minimums |= dict.fromkeys(
            (
                "lookback_days",
                "trees",
                "shuffles",
                "site_buckets",
                "buckets_per_period",
            ),
            1,
        )
        minimums |= dict.fromkeys(("batch_bytes", "batches_per_file"), 1)
        for name, minimum in minimums.items():
            if getattr(self, name) < minimum:
                raise ValueError(f"{name} must be at least {minimum}")
        for name in ("average_windows", "step_minutes"):
            if any(length < 1 for length in getattr(self, name)):
                raise ValueError(f"all {name} must be at least 1")
        for name in ("tree_models", "trials"):
            if any(entry.model not in TREE_DEFAULTS for entry in getattr(self, name)):
                raise ValueError(
                    f"{name} may only name the models {', '.join(TREE_DEFAULTS)}"
                )
        if not 0 <= self.test_share < 1:
            raise ValueError("test_share must be at least 0 and below 1")

    def completed(self, overrides: TreeSettings) -> TreeSettings:
        """Return ``overrides`` with unset values filled from ``tree_models``, then from ``trees`` and the defaults."""
        values = {"trees": self.trees}
        for layer in (
            *(entry for entry in self.tree_models if entry.model == overrides.model),
            overrides,
        ):
            values |= {
                name: value for name, value in vars(layer).items() if value is not None
            }
        return replace(TREE_DEFAULTS[overrides.model], **values)

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Read settings from a TOML file whose keys are the field names; missing keys keep their defaults."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return cls(**{name: _lists_to_tuples(value) for name, value in values.items()})


def _lists_to_tuples(value: object) -> object:
    if isinstance(value, dict):
        return TreeSettings(**value)
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


DEFAULTS = Settings()
