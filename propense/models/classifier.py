"""A fitted model bundled with its input feature columns."""

from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propense.functions.reshaping import named, total
from propense.models.ensembles import LEAF, TreeEnsemble, load_ensemble, save_ensemble
from propense.models.examples import build_vector_assembler, get_feature_columns, point
from propense.models.learners import Learner
from propense.sources.tables import create_local_df


@dataclass(frozen=True)
class Classifier:
    features: list[str]
    model: Model | TreeEnsemble

    @classmethod
    def fit(cls, learner: Learner, examples: DataFrame) -> "Classifier":
        return cls(get_feature_columns(examples), learner.fit(examples))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        if ensemble := load_ensemble(spark, path):
            return cls(*ensemble)
        assembler, model = PipelineModel.load(path).stages
        return cls([name.strip("`") for name in assembler.getInputCols()], model)

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the model at ``path``. An MLlib model is saved as a plain ``PipelineModel``."""
        if isinstance(self.model, TreeEnsemble):
            save_ensemble(spark, path, self.features, self.model)
        else:
            PipelineModel(
                [build_vector_assembler(self.features), self.model]
            ).write().overwrite().save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` to a batch or streaming DataFrame that has the feature columns."""
        model = self.model
        if isinstance(model, TreeEnsemble):
            return df.withColumn(
                "probability", model.probabilities(point(self.features))[0]
            )
        # A model trained only on target 0 has no probability for the positive class.
        probability = F.coalesce(
            F.get(vector_to_array(F.col("_classes")), 1), F.lit(0.0)
        )
        output_params = {
            model.probabilityCol: "_classes",
            model.predictionCol: "",
            model.rawPredictionCol: "",
        }
        scored_df = model.transform(
            build_vector_assembler(self.features).transform(df), output_params
        )
        return scored_df.withColumn("probability", probability).drop(
            "_classes", "features"
        )

    def importances(self) -> list[dict]:
        """Rank features by descending share of split gain, breaking ties by name. Empty for linear models."""
        if isinstance(self.model, TreeEnsemble):
            importances = self.model.gain_shares(len(self.features))
        elif hasattr(type(self.model), "featureImportances"):
            importances = self.model.featureImportances.toArray()
        else:
            return []
        ranked = sorted(
            zip(self.features, importances.tolist()),
            key=lambda entry: (-entry[1], entry[0]),
        )
        return [
            {"feature": feature, "importance": importance, "importance_rank": rank}
            for rank, (feature, importance) in enumerate(ranked, 1)
        ]

    def weights(self, examples: DataFrame, c: float = 1.0) -> DataFrame:
        """Return a linear model's (term, weight, objective) rows. The objective is the L2-penalized log loss on ``examples``."""
        coefficients = self.model.coefficients.toArray().tolist()
        intercept = self.model.intercept
        log_odds = (
            total(named(name) * coef for name, coef in zip(self.features, coefficients))
            + intercept
        )
        objective = examples.agg(
            c * F.sum(_log_loss(log_odds))
            + sum(coef * coef for coef in coefficients) / 2
        ).scalar()
        terms = [*zip(self.features, coefficients), ("intercept", intercept)]
        rows = [{"term": term, "weight": weight} for term, weight in terms]
        return create_local_df(
            examples.sparkSession, rows, "term string, weight double"
        ).withColumn("objective", objective)

    def boosting_progress(self, **splits: DataFrame) -> list[dict]:
        """Return each boosting round's leaf count, depth, training row count and mean log loss on each data split."""
        losses = {
            f"{name}_log_loss": self.model.staged_log_loss(
                examples, point(self.features)
            )
            for name, examples in splits.items()
        }
        progress = []
        for tree_index, tree in enumerate(self.model.trees):
            leaves = tree[tree["feature"] == LEAF]
            depth = int(leaves["depth"].max())
            num_rows = int(leaves["rows"].sum())
            tree_stats = {
                "tree_no": tree_index + 1,
                "leaves": len(leaves),
                "depth": depth,
                "train_rows": num_rows,
            }
            progress.append(
                tree_stats
                | {
                    name: loss_by_tree.get(tree_index)
                    for name, loss_by_tree in losses.items()
                }
            )
        return progress


def _log_loss(log_odds: Column) -> Column:
    margin = F.when(F.col("target") == 1, log_odds).otherwise(-log_odds)
    return F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
