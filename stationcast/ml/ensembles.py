"""Spark ML tree ensembles that load their trees lazily to avoid overhead after each fit.

PySpark discovers a model's parameters by reading every attribute that is not a plain property. That
includes the cached `trees`, so each fit ends by wrapping every tree in a Python object. In a grid
search over large forests this takes several times as long as training. These subclasses make
`trees` a plain property; the fitted and saved models are unchanged.
"""

from py4j.java_gateway import JavaObject
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)


class _LazyTreesMixin:
    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


class ForestModel(_LazyTreesMixin, RandomForestRegressionModel):
    """Random forest model with lazily loaded trees."""


class BoostedTreesModel(_LazyTreesMixin, GBTRegressionModel):
    """Gradient-boosted tree model with lazily loaded trees."""


class ForestRegressor(RandomForestRegressor):
    """Random forest regressor that produces a `ForestModel`."""

    def _create_model(self, java_model: JavaObject) -> ForestModel:
        return ForestModel(java_model)


class BoostedTreesRegressor(GBTRegressor):
    """Gradient-boosted tree regressor that produces a `BoostedTreesModel`."""

    def _create_model(self, java_model: JavaObject) -> BoostedTreesModel:
        return BoostedTreesModel(java_model)
