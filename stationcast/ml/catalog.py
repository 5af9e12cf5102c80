"""Model catalog: model types, tuned hyperparameters, search grids and sensitivity sweeps."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from numbers import Real
from typing import Any, TypeVar

from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression

from stationcast.ml.ensembles import BoostedTreesRegressor, ForestRegressor
from stationcast.schema import LABEL

T = TypeVar("T")

SEED = 42


@dataclass(frozen=True)
class ModelKind:
    """A Spark ML regressor class with its parameter aliases and default parameters."""

    regressor: type[Estimator]
    spark_names: Mapping[str, str]
    defaults: Mapping[str, Any]


_TREE_PARAM_NAMES = {
    "depth": "maxDepth",
    "bins": "maxBins",
    "row_share": "subsamplingRate",
    "leaf_rows": "minInstancesPerNode",
}
_LINEAR_PARAM_NAMES = {
    "penalty": "regParam",
    "l1_share": "elasticNetParam",
    "iterations": "maxIter",
    "tolerance": "tol",
}

MODEL_KINDS = {
    "elastic": ModelKind(
        LinearRegression, _LINEAR_PARAM_NAMES, {"standardization": False}
    ),
    "gbrt": ModelKind(
        BoostedTreesRegressor,
        _TREE_PARAM_NAMES | {"trees": "maxIter", "step_size": "stepSize"},
        {"seed": SEED},
    ),
    # Leave `cacheNodeIds` off: it stores several extra values per row and tree, exhausting memory.
    "rf": ModelKind(
        ForestRegressor, _TREE_PARAM_NAMES | {"trees": "numTrees"}, {"seed": SEED}
    ),
}


def get_model_entry(registry: Mapping[str, T], name: str) -> T:
    """Look up a model in `registry`, raising a ValueError with the valid names if it is unknown."""
    if name not in registry:
        raise ValueError(f"unknown model {name!r}; choose from {', '.join(registry)}")
    return registry[name]


@dataclass(frozen=True)
class ModelSpec:
    """A model type and its hyperparameters, keyed by alias or Spark ML parameter name."""

    kind: str
    settings: Mapping[str, Any]

    def __post_init__(self) -> None:
        get_model_entry(MODEL_KINDS, self.kind)

    @property
    def grows_trees(self) -> bool:
        """Whether this is a tree ensemble, which makes many passes over the training data."""
        return MODEL_KINDS[self.kind].regressor is not LinearRegression

    def with_setting(self, name: str, value: Any) -> "ModelSpec":
        """Return a copy with one hyperparameter overridden."""
        return ModelSpec(self.kind, {**self.settings, name: value})

    def without_setting(self, name: str) -> "ModelSpec":
        """Return a copy with one hyperparameter reset to its Spark ML default."""
        remaining = {key: value for key, value in self.settings.items() if key != name}
        return ModelSpec(self.kind, remaining)

    def estimator(self, label: str = LABEL) -> Estimator:
        """Build an unfitted regressor that predicts `label` from the `features` vector."""
        kind = MODEL_KINDS[self.kind]
        params = {
            kind.spark_names.get(name, name): value
            for name, value in self.settings.items()
        }
        regressor = kind.regressor(labelCol=label, **kind.defaults)
        if unknown := [name for name in params if not regressor.hasParam(name)]:
            raise ValueError(f"model {self.kind!r} has no setting {', '.join(unknown)}")
        return regressor.setParams(**params)


@dataclass(frozen=True)
class Sweep:
    """A sensitivity sweep that varies the hyperparameters of `base` one at a time."""

    base: ModelSpec
    values: Mapping[str, Sequence[float]]

    def __post_init__(self) -> None:
        for name, values in self.values.items():
            if not all(isinstance(value, Real) for value in values):
                raise ValueError(
                    f"only numbers can be swept, but {name!r} has {list(values)}"
                )


def _build_param_grid(
    kind: str, names: Sequence[str], *rows: Sequence, **fixed_params: Any
) -> tuple[ModelSpec, ...]:
    return tuple(
        ModelSpec(kind, dict(zip(names, row, strict=True)) | fixed_params)
        for row in rows
    )


# Hyperparameters used when fitting a model without a grid search.
TUNED_SPECS = {
    "elastic": ModelSpec(
        "elastic",
        {"penalty": 0.00012, "l1_share": 0.07, "iterations": 120, "tolerance": 1e-6},
    ),
    "gbrt": ModelSpec(
        "gbrt",
        {"trees": 70, "depth": 4, "step_size": 0.2, "row_share": 1.0, "leaf_rows": 5},
    ),
    "rf": ModelSpec("rf", {"trees": 100, "depth": 8, "row_share": 0.9, "leaf_rows": 5}),
}


def get_tuned_spec(name: str, overrides: Mapping[str, Any] | None = None) -> ModelSpec:
    """Return the tuned spec for a model type, with any `overrides` applied."""
    return ModelSpec(
        name, {**get_model_entry(TUNED_SPECS, name).settings, **(overrides or {})}
    )


# Grid search candidates for the training job, numbered from 1.
PARAM_GRIDS = {
    "elastic": _build_param_grid(
        "elastic",
        ("penalty", "l1_share", "iterations", "tolerance"),
        (0.00015, 0.08, 80, 1e-6),
        (0.00018, 0.09, 160, 5e-7),
        (0.00012, 0.07, 120, 1e-6),
        (0.0003, 0.12, 200, 1e-6),
    ),
    "gbrt": _build_param_grid(
        "gbrt",
        ("trees", "depth", "bins", "row_share"),
        (80, 5, 32, 1.0),
        (120, 7, 64, 0.8),
        step_size=0.1,
        leaf_rows=5,
    ),
    "rf": _build_param_grid("rf", ("trees", "depth", "row_share"), (80, 8, 0.8)),
}

# Reduced-feature experiment: a broad random forest grid search on a single feature.
REDUCED_INPUTS = ("dt_min",)
REDUCED_PARAM_GRID = _build_param_grid(
    "rf",
    ("trees", "depth", "row_share"),
    (80, 8, 0.8),
    (160, 8, 0.8),
    (120, 10, 0.9),
    (240, 10, 0.9),
    (200, 14, 1.0),
    (320, 14, 1.0),
    leaf_rows=5,
)

# Default sensitivity sweeps, using Spark ML's defaults as the baseline.
SWEEPS = {
    "elastic": Sweep(
        ModelSpec(
            "elastic",
            {
                "penalty": 0.0,
                "l1_share": 0.0,
                "iterations": 100,
                "standardization": True,
            },
        ),
        {"penalty": (0.01, 0.05, 0.1, 0.5, 1.0), "l1_share": (0.0, 0.2, 0.5, 0.7, 1.0)},
    ),
    "gbrt": Sweep(
        ModelSpec("gbrt", {"trees": 20, "depth": 5, "bins": 32, "row_share": 1.0}),
        {"step_size": (0.05, 0.1, 0.2, 0.5, 1.0)},
    ),
    "rf": Sweep(
        ModelSpec("rf", {"trees": 20, "depth": 5, "row_share": 1.0}),
        {
            "trees": (20, 50, 80, 100, 150),
            "depth": (2, 5, 7, 10, 15),
            "row_share": (0.5, 0.6, 0.7, 0.8, 0.9, 1.0),
        },
    ),
}

# A second sweep for boosted trees, at their default step size.
GBT_SWEEP_VALUES = {
    "depth": tuple(range(2, 9)),
    "trees": (20, 50, 80, 100, 150),
    "bins": (16, 32, 64),
    "row_share": (0.5, 0.7, 0.8, 0.9, 1.0),
}
