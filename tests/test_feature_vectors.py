import pytest
from pyspark.ml.linalg import DenseVector

from propense.models import learners
from propense.models.examples import (
    build_vector_assembler,
    get_feature_columns,
    vectorize,
)
from propense.models.learners import LogisticLearner, DecisionTreeLearner


def test_vectorize_returns_dense_vectors_and_fits_same_model_as_vector_assembler(
    spark, monkeypatch
):
    features = [f"int(id % {divisor} = 0) AS `x.{divisor}`" for divisor in range(2, 12)]
    examples = spark.range(200, numPartitions=1).selectExpr(
        "id AS row_id", *features, "int(id % 12 < 3) AS target"
    )
    assert {type(row.features) for row in vectorize(examples).collect()} == {
        DenseVector
    }
    dense_model = LogisticLearner(1.0, 3, 1e-6).fit(examples)
    monkeypatch.setattr(
        learners,
        "vectorize",
        build_vector_assembler(get_feature_columns(examples)).transform,
    )
    assembler_model = LogisticLearner(1.0, 3, 1e-6).fit(examples)
    assert (dense_model.coefficients, dense_model.intercept) == (
        assembler_model.coefficients,
        assembler_model.intercept,
    )


@pytest.mark.parametrize(
    "learner", [LogisticLearner(1.0, 3, 1e-6), DecisionTreeLearner(2, 8)]
)
def test_null_feature_raises_instead_of_defaulting_to_zero(spark, learner):
    examples = spark.range(20, numPartitions=1).selectExpr(
        "id AS row_id", "nullif(id, 7) AS x", "int(id % 2) target"
    )
    with pytest.raises(Exception, match="NaN"):
        learner.fit(examples)
