"""Training spec defining the sampler, model and hyperparameters. Written by experiments and read by training."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession

from propense.models.learners import (
    MAX_DEPTH,
    BoostingLearner,
    RandomForestLearner,
    Learner,
    LogisticLearner,
    DecisionTreeLearner,
)
from propense.operators.resampling import ORIGINAL, SAMPLERS, TOMEK
from propense.sources.documents import read_document, write_document

_BOOSTING_DEFAULTS = {
    "n_estimators": 100,
    "learning_rate": 0.1,
    "min_samples_leaf": 1,
    "max_bins": BoostingLearner.bins,
}

# Supported models and their default parameters, in the order experiments evaluate them. A limit of None is unbounded.
MODEL_DEFAULTS: dict[str, dict[str, Any]] = {
    "logistic_regression": {"C": 1.0, "max_iter": 1000, "tol": 1e-6},
    "decision_tree": {"max_depth": 10, "max_bins": 128},
    "random_forest": {
        "n_estimators": 100,
        "max_depth": None,
        "min_samples_split": 2,
        "min_samples_leaf": 1,
        "class_weight": None,
        "max_bins": RandomForestLearner.bins,
        "max_rows": RandomForestLearner.max_rows,
    },
    "gradient_boosting": _BOOSTING_DEFAULTS | {"max_depth": 3},
    "boosting_subsampled": _BOOSTING_DEFAULTS
    | {"max_depth": 6, "learning_rate": 0.3, "subsample": 0.8},
    "boosting_leaf_capped": _BOOSTING_DEFAULTS
    | {"max_depth": None, "num_leaves": 31, "min_samples_leaf": 20},
}

# Hyperparameter search grids. Models not listed here keep their defaults.
TUNING_GRIDS: dict[str, dict[str, list]] = {
    "random_forest": {
        "n_estimators": [100, 200],
        "max_depth": [10, 20, MAX_DEPTH],
        "min_samples_split": [2, 5],
        "min_samples_leaf": [1, 2],
        "class_weight": ["balanced", "none"],
    },
    "boosting_subsampled": {
        "n_estimators": [100, 200],
        "max_depth": [3, 5, 7],
        "learning_rate": [0.01, 0.1],
        "subsample": [0.8, 1.0],
    },
    "boosting_leaf_capped": {
        "n_estimators": [100, 200],
        "max_depth": [5, 10, 15],
        "learning_rate": [0.01, 0.1],
        "num_leaves": [31, 50],
    },
}

_PARAM_RANGES = {
    "n_estimators": (1, math.inf),
    "max_depth": (0, MAX_DEPTH),
    "num_leaves": (2, math.inf),
    "min_samples_leaf": (1, math.inf),
    "subsample": (0, 1),
    "max_bins": (2, 2**16),
    "max_rows": (1, math.inf),
}


@dataclass(frozen=True)
class TrainingSpec:
    """Training configuration. Parameters may be typed values or strings.

    If ``categorical_columns`` is ``None``, every string feature is treated as categorical.
    """

    model_name: str
    sampler: str = ORIGINAL
    parameters: Mapping[str, Any] = field(default_factory=dict)
    categorical_columns: list[str] | None = None

    def __post_init__(self):
        if self.model_name not in MODEL_DEFAULTS:
            raise ValueError(
                f"Unknown model {self.model_name!r}; choose from {', '.join(MODEL_DEFAULTS)}"
            )
        if self.sampler not in SAMPLERS:
            raise ValueError(
                f"Unknown sampler {self.sampler!r}; choose from {', '.join(SAMPLERS)}"
            )
        if unknown := sorted(
            set(self.parameters) - set(MODEL_DEFAULTS[self.model_name])
        ):
            raise ValueError(f"{self.model_name} has no parameter {', '.join(unknown)}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainingSpec":
        document = read_document(spark, path)
        return cls(
            **{
                name: document[name]
                for name in cls.__dataclass_fields__
                if name in document
            }
        )

    def save(self, spark: SparkSession, path: str, **metadata: Any) -> None:
        """Write the spec as JSON, along with ``metadata`` such as its evaluation metrics."""
        write_document(spark, path, self.as_document() | metadata)

    def as_document(self) -> dict[str, Any]:
        return vars(self) | {"parameters": self.text_parameters()}

    def text_parameters(self) -> dict[str, str]:
        """Return all parameters, including defaults, as strings."""
        return {
            name: str(value)
            for name, value in {
                **MODEL_DEFAULTS[self.model_name],
                **self.parameters,
            }.items()
        }

    def with_parameters(self, parameters: Mapping[str, Any]) -> "TrainingSpec":
        return replace(self, parameters={**self.parameters, **parameters})

    def learner(self) -> Learner:
        """Build the learner for this spec. Equivalent specs produce learners that compare equal."""
        params = {
            name: _parse_param_value(text)
            for name, text in self.text_parameters().items()
        }
        if self.model_name == "logistic_regression":
            return LogisticLearner(params["C"], params["max_iter"], params["tol"])
        if params["max_depth"] in (None, -1):
            params["max_depth"] = MAX_DEPTH
        for name, (min_value, max_value) in _PARAM_RANGES.items():
            if (
                params.get(name) is not None
                and not min_value <= params[name] <= max_value
            ):
                raise ValueError(f"{name} must be from {min_value} to {max_value}")
        depth = params["max_depth"]
        bins = params["max_bins"]
        if self.model_name == "decision_tree":
            return DecisionTreeLearner(depth, bins)
        num_trees = params["n_estimators"]
        min_leaf_rows = params["min_samples_leaf"]
        if self.model_name == "random_forest":
            if (
                params["class_weight"] not in (None, "balanced")
                or params["max_rows"] is None
            ):
                raise ValueError(
                    "A forest needs a class_weight of none or balanced, and a number for max_rows"
                )
            balanced = params["class_weight"] == "balanced"
            return RandomForestLearner(
                num_trees,
                depth,
                params["min_samples_split"],
                min_leaf_rows,
                balanced,
                bins,
                params["max_rows"],
            )
        subsample = params.get("subsample", 1.0)
        max_leaves = params.get("num_leaves")
        return BoostingLearner(
            num_trees,
            depth,
            params["learning_rate"],
            subsample,
            max_leaves,
            min_leaf_rows,
            bins,
        )


def _parse_param_value(text: str) -> int | float | str | None:
    for numeric_type in (int, float):
        try:
            return numeric_type(text)
        except ValueError:
            continue
    return None if text.lower() == "none" else text


# Default production spec, used until an experiment finds a better one.
PRODUCTION_SPEC = TrainingSpec(
    "boosting_leaf_capped",
    TOMEK,
    {"n_estimators": 100, "max_depth": 15, "learning_rate": 0.1, "num_leaves": 50},
)
