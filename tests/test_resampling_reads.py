from pyspark.sql import functions as F

from propense.models.examples import arrange
from propense.operators import resampling
from propense.operators.resampling import SMOTE, Resampler


def test_oversampling_scans_input_at_most_three_times(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(200, numPartitions=2).selectExpr(
        "id", "int(id * id % 101) AS x", "int(id % 10 = 0) AS target"
    )
    balanced_df = Resampler(
        df.mapInArrow(count_rows, df.schema), "id", ["x"]
    ).training_set(SMOTE)
    assert balanced_df.agg(F.count("*"), F.sum("target")).first() == (360, 180)
    assert rows_read.value <= 3 * 200


def test_arrange_does_not_materialize_or_count_oversampled_set_first(
    spark, monkeypatch
):
    df = spark.range(200, numPartitions=2).selectExpr(
        "id", "int(id * id % 101) AS x", "int(id % 10 = 0) AS target"
    )
    resampler = Resampler(df, "id", ["x"])
    with monkeypatch.context() as patch:
        patch.setattr(resampling, "store", None)
        balanced_df = resampler.training_set(SMOTE, read_once=True)
        patch.setattr(type(balanced_df), "count", None)
        arranged_rows = arrange(balanced_df, resampler.known_size(SMOTE)).collect()
    assert len(arranged_rows) == resampler.known_size(SMOTE) == 360
    assert arranged_rows == arrange(resampler.training_set(SMOTE)).collect()
