"""Model hyperparameters, named as in common boosting libraries and mapped to MLlib parameters."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

DEFAULT_SEED = 42
MAX_INT = 2**31 - 1


def _make_int_converter(
    low: int, high: int = MAX_INT
) -> Callable[[object], int | None]:
    def convert(value: object) -> int | None:
        is_valid = (
            type(value) in (int, float) and low <= value <= high and value == int(value)
        )
        return int(value) if is_valid else None

    return convert


def _share(value: object) -> float | None:
    return float(value) if type(value) in (int, float) and 0 < value <= 1 else None


def _fraction_as_string(value: object) -> str | None:
    return str(fraction) if (fraction := _share(value)) else None


def _depth_for_leaves(value: object) -> int | None:
    return (
        num_leaves.bit_length() - 1
        if (num_leaves := _make_int_converter(1)(value))
        else None
    )


# Maps each hyperparameter to its MLlib parameter and a converter that returns None if invalid.
# If several map to the same MLlib parameter, the first with a valid value takes precedence.
TREE_SETTINGS = {
    "max_depth": ("maxDepth", _make_int_converter(0, 30)),
    "num_leaves": ("maxDepth", _depth_for_leaves),
    "max_bin": ("maxBins", _make_int_converter(2)),
    "min_child_samples": ("minInstancesPerNode", _make_int_converter(1)),
    "min_child_weight": ("minInstancesPerNode", _make_int_converter(1)),
    "min_samples_leaf": ("minInstancesPerNode", _make_int_converter(1)),
    "subsample": ("subsamplingRate", _share),
    "colsample_bytree": ("featureSubsetStrategy", _fraction_as_string),
    "random_state": ("seed", _make_int_converter(0)),
}
APPROXIMATED = ("num_leaves",)
LOSSES = {"mse": "squared", "mae": "absolute"}
DEFAULT_LEARNING_RATE = 0.1

LEARNERS = {
    "boosted": (
        GBTRegressor,
        {
            **TREE_SETTINGS,
            "n_estimators": ("maxIter", _make_int_converter(1)),
            "learning_rate": ("stepSize", _share),
            "objective": ("lossType", lambda value: LOSSES.get(str(value))),
        },
    ),
    "forest": (
        RandomForestRegressor,
        {**TREE_SETTINGS, "n_estimators": ("numTrees", _make_int_converter(1))},
    ),
    "linear": (LinearRegression, {"max_iter": ("maxIter", _make_int_converter(1))}),
    "logistic": (LogisticRegression, {"max_iter": ("maxIter", _make_int_converter(1))}),
}


@dataclass(frozen=True)
class Recipe:
    """A model type, its hyperparameters, and whether to min-max scale its features."""

    kind: str
    params: Mapping[str, object] = field(default_factory=dict)
    scaling: bool = True

    def with_params(self, **params: object) -> "Recipe":
        """Return a copy of this recipe with the given hyperparameters overridden."""
        return replace(self, params={**self.params, **params})

    def estimator(self, features_column: str, label: str) -> Estimator:
        """Build the MLlib estimator, using the default seed if the recipe specifies none."""
        estimator = LEARNERS[self.kind][0](featuresCol=features_column, labelCol=label)
        if estimator.hasParam("seed"):
            estimator.setSeed(DEFAULT_SEED)
        return estimator.setParams(**self._mllib_params())

    def settings(self) -> dict:
        """Return the effective configuration, including approximated and ignored parameters."""
        used_params = {name: self.params[name] for name in self._translated()}
        return {
            "kind": self.kind,
            "scaling": self.scaling,
            "applied": {k: v for k, v in used_params.items() if k not in APPROXIMATED},
            "approximated": {k: v for k, v in used_params.items() if k in APPROXIMATED},
            "as_mllib_params": self._mllib_params(),
            "not_applied": {
                k: v for k, v in self.params.items() if k not in used_params
            },
        }

    def _mllib_params(self) -> dict[str, object]:
        params = dict(self._translated().values())
        if self.kind == "boosted" and params.get("lossType") != "absolute":
            # With squared loss, MLlib fits twice the residual, which would double the learning rate.
            params["stepSize"] = params.get("stepSize", DEFAULT_LEARNING_RATE) / 2
        return params

    def _translated(self) -> dict[str, tuple[str, object]]:
        translated, assigned_params = {}, set()
        for name, (mllib_param, convert) in LEARNERS[self.kind][1].items():
            value = convert(self.params.get(name))
            if value is not None and mllib_param not in assigned_params:
                translated[name] = (mllib_param, value)
                assigned_params.add(mllib_param)
        return translated


# Beyond this size, ten more trees lower the validation error by only about half a percent.
DEFAULT_BOOSTING = Recipe(
    "boosted", {"n_estimators": 50, "max_depth": 5, "learning_rate": 0.3}
)
UNSCALED_BOOSTING = replace(DEFAULT_BOOSTING, scaling=False)

# Tuned presets, and the number of trees to train for them in a trial run.
TRIAL_TREES = 100
ROW_SAMPLED_BOOSTING = Recipe(
    "boosted",
    {
        "n_estimators": 2796,
        "learning_rate": 0.00591,
        "max_depth": 13,
        "num_leaves": 87,
        "min_child_samples": 100,
        "subsample": 0.57,
        "colsample_bytree": 0.98,
        "reg_alpha": 0.773,
        "reg_lambda": 3.508,
    },
)
COLUMN_SAMPLED_BOOSTING = Recipe(
    "boosted",
    {
        "n_estimators": 100,
        "learning_rate": 0.014,
        "max_depth": 17,
        "min_child_weight": 28,
        "subsample": 1.0,
        "colsample_bytree": 0.5,
        "random_state": 2020,
        "reg_alpha": 0.247,
        "reg_lambda": 0.0757,
    },
)
SMALL_FOREST = Recipe("forest", {"n_estimators": 5, "max_depth": 3})

# With absolute loss, each tree changes a prediction by at most the learning rate, regardless of
# the size of the error. The learning rate must therefore be about as small as a typical error.
ABSOLUTE_LOSS_BOOSTING = Recipe(
    "boosted",
    {
        "objective": "mae",
        "n_estimators": 250,
        "learning_rate": 0.03,
        "num_leaves": 200,
        "min_child_samples": 20,
        "random_state": 156,
    },
    scaling=False,
)
