"""Learners for each model type and their hyperparameters. Each one fits on a DataFrame of training examples."""

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, replace

from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.models.bagging import ForestSettings, fit_forest
from propense.models.boosting import Trial, fit_boosted
from propense.models.ensembles import GrowthLimits, TreeEnsemble
from propense.models.examples import vectorize
from propense.models.tree_growth import BoostingSettings
from propense.operators.splitting import SEED

# Maximum supported tree depth, also used to represent unlimited depth.
MAX_DEPTH = 30


class Learner(ABC):
    # Whether reproducible training requires a deterministic row order.
    needs_order = True

    @abstractmethod
    def fit(self, examples: DataFrame) -> Model | TreeEnsemble:
        """Fit a model on materialized examples."""

    def covers(self, other: "Learner") -> bool:
        """Return whether pruning this learner's model to ``other.limits`` yields ``other``'s model without a refit."""
        return other == self

    def rows_used(self, rows: int) -> int:
        """Return the number of rows used for training, given the input row count."""
        return rows


@dataclass(frozen=True)
class LogisticLearner(Learner):
    """L2-regularized logistic regression on unscaled features.

    Minimizes ``c`` times the summed log loss plus half the sum of squared coefficients.
    """

    c: float
    max_iterations: int
    tolerance: float

    def fit(self, examples: DataFrame) -> Model:
        model = LogisticRegression(
            labelCol="target",
            family="binomial",
            # MLlib averages the loss while this objective sums it, so divide by the row count.
            regParam=1 / (self.c * examples.count()),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(vectorize(examples))
        # Drop the training summary: it references the session, which is not serializable after using an Observation.
        model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
        return model


@dataclass(frozen=True)
class DecisionTreeLearner(Learner):
    """Decision tree using Gini impurity, with up to ``bins`` candidate thresholds per feature."""

    depth: int
    bins: int

    def fit(self, examples: DataFrame) -> Model:
        estimator = DecisionTreeClassifier(
            labelCol="target", maxDepth=self.depth, maxBins=self.bins, seed=SEED
        )
        return estimator.fit(vectorize(examples))


class RandomForestLearner(ForestSettings, Learner):
    """Random forest of bagged decision trees."""

    @property
    def limits(self) -> GrowthLimits:
        return GrowthLimits(self.trees, self.depth, self.min_split_rows)

    def fit(self, examples: DataFrame) -> TreeEnsemble:
        return fit_forest(examples, ForestSettings(**asdict(self)))

    def covers(self, other: Learner) -> bool:
        return (
            isinstance(other, RandomForestLearner)
            and replace(other, **self.limits._asdict()) == self
            and other.trees <= self.trees
            and other.depth <= self.depth
            and other.min_split_rows >= self.min_split_rows
        )

    def rows_used(self, rows: int) -> int:
        return min(rows, self.max_rows)


class BoostingLearner(BoostingSettings, Learner):
    """Gradient-boosted trees trained with log loss."""

    needs_order = False

    @property
    def limits(self) -> GrowthLimits:
        return GrowthLimits(self.trees, self.depth)

    def trial(self, holdout_fold: int | None) -> Trial:
        return Trial(BoostingSettings(**asdict(self)), holdout_fold)

    def fit(self, examples: DataFrame) -> TreeEnsemble:
        return fit_boosted(examples.withColumn("fold", F.lit(1)), [self.trial(None)])[0]

    def covers(self, other: Learner) -> bool:
        return (
            isinstance(other, BoostingLearner)
            and other.trees <= self.trees
            and replace(other, trees=self.trees) == self
        )
