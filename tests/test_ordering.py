import random

import pytest
from pyspark.sql import functions as F

from propense.operators.joins import broadcast_if_small
from propense.operators.ordering import add_row_numbers, add_running_totals
from tests.helpers import assert_rows_equal, table


@pytest.fixture(params=["one slice", "many slices"])
def any_slicing(request):
    if request.param == "many slices":
        request.getfixturevalue("as_on_a_cluster")


def test_running_totals_handle_ties_skew_and_null_keys(spark, any_slicing):
    rng = random.Random(1)
    groups = [rng.choice(["hot", "hot", None, f"g{n % 40}"]) for n in range(600)]
    rows = [(group, rng.randrange(60), rng.randrange(5)) for group in groups]

    def sum_weights(group, predicate) -> int:
        return sum(
            weight
            for row_group, value, weight in rows
            if row_group == group and predicate(value)
        )

    expected = [
        (
            group,
            x,
            weight,
            sum_weights(group, x.__gt__),
            sum_weights(group, x.__ge__),
            sum_weights(group, lambda value: True),
        )
        for group, x, weight in rows
    ]
    assert_rows_equal(
        add_running_totals(
            table(spark, "g string, x int, w int", *rows), ["g"], ["x"], ["w"]
        ),
        expected,
    )


def test_look_ahead_crosses_partitions_but_not_groups(spark, any_slicing):
    df = spark.range(100).selectExpr("id < 70 AS g", "id", "id AS w")
    result_df = add_running_totals(df, ["g"], ["id"], ["w"], look_ahead=True).select(
        "id", "w_next"
    )
    assert_rows_equal(
        result_df, [(n, None if n in (69, 99) else n + 1) for n in range(100)]
    )


def test_add_row_numbers_handles_empty_input(spark, any_slicing):
    assert (
        add_row_numbers(spark.range(5).filter("id < 0"), [], ["id"], "place").count()
        == 0
    )


def test_single_group_is_distributed_across_partitions(spark, as_on_a_cluster):
    numbered_df = add_row_numbers(spark.range(8_000), [], ["id"], "place")
    partition_counts = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("place") == F.col("id") + 1))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts) == 8_000
        and max(row[1] for row in partition_counts) < 1_500
    )


def test_broadcast_if_small_respects_size_threshold(spark, setting):
    def get_physical_plan() -> str:
        lookup_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
        return (
            spark.range(100)
            .join(broadcast_if_small(lookup_df), "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "BroadcastHashJoin" in get_physical_plan()
    setting("spark.propense.broadcastBytes", 5_000)
    assert "SortMergeJoin" in get_physical_plan()
