import numpy as np
import pytest

from propense.models.ensembles import GrowthLimits
from propense.models.examples import point
from propense.models.learners import BoostingLearner


def test_staged_loss_matches_model_truncated_after_each_tree(spark):
    columns = (
        "id AS row_id",
        "id % 7 AS a",
        "id % 5 AS b",
        "int(id % 7 + id % 3 > 5) AS target",
    )
    train_df = (
        spark.range(400, numPartitions=3).selectExpr(*columns).filter("row_id > 150")
    )
    model = BoostingLearner(4, 2, 0.5).fit(train_df)
    rows = np.array(train_df.collect(), float)
    positive_probs = model._probabilities(
        rows[:, 1:3], [GrowthLimits(num_trees, 2) for num_trees in range(1, 5)]
    )
    expected = -np.log(
        np.where(rows[:, 3] == 1, positive_probs, 1 - positive_probs)
    ).mean(axis=1)
    assert model.staged_log_loss(train_df, point(["a", "b"])) == pytest.approx(
        dict(enumerate(expected)), rel=1e-12
    )
    assert model.staged_log_loss(train_df.filter("a < 0"), point(["a", "b"])) == {}
