import numpy as np

from propense.models import bagging
from propense.models.examples import fit_binning


def test_rows_are_binned_on_executors_and_collected_as_one_byte_per_value(
    spark, monkeypatch
):
    examples = spark.range(300).selectExpr(
        "299 - id AS row_id", "id AS a", "id % 3 AS b", "int(id % 2) AS target"
    )
    monkeypatch.setattr(type(examples), "toArrow", None)
    binning = fit_binning(examples, 300, bins=4)
    assert [edges.tolist() for edges in binning.thresholds] == [
        [74.5, 149.5, 224.5, np.inf],
        [0.5, 1.5, np.inf],
    ]
    bins, targets = bagging._collect_binned_sample(examples, binning)
    assert bins.nbytes == 600 and bins.tolist() == [
        [id_ // 75, id_ % 3] for id_ in reversed(range(300))
    ]
    assert targets.tolist() == [1, 0] * 150
