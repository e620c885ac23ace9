from collections import Counter

import pytest
from pyspark.sql import functions as F

from propense.operators import splitting
from propense.operators.encoding import Vocabulary
from propense.operators.scaling import ColumnMoments
from tests.helpers import assert_rows_equal, table, collect_tuples


def test_vocabulary_keeps_code_point_order_after_save_and_load(spark, tmp_path):
    sorted_values = ["", " a", "B", "a", "e\u0301", "é", "ｓ", "💼"]
    train_df = table(
        spark,
        "x string",
        *[(value,) for value in [None, *reversed(sorted_values), "a"]],
    )
    Vocabulary.fit(train_df, ["x"]).save(str(tmp_path))
    new_df = table(
        spark, "x string", *[(value,) for value in [*sorted_values, "A", None]]
    )
    expected = [(value, code, "") for code, value in enumerate(sorted_values)] + [
        ("A", None, "x"),
        (None, None, "x"),
    ]
    assert_rows_equal(
        Vocabulary.load(spark, str(tmp_path)).encode_checked(new_df, {"x": "code"}),
        expected,
    )


def test_encodes_high_cardinality_column(spark, as_on_a_cluster):
    df = spark.range(900).selectExpr(
        "id", "format_string('%04d', least(id, 600)) AS many", "string(id % 2) AS few"
    )
    encoded_df = Vocabulary.fit(df, ["many", "few"]).encode(df, ["many", "few"])
    assert_rows_equal(encoded_df, [(n, min(n, 600), n % 2) for n in range(900)])


def test_scaling_and_imputing(spark):
    df = table(
        spark,
        "x int, constant int, empty int",
        (1, 7, None),
        (None, 7, None),
        (2, None, None),
    )
    moments = ColumnMoments.fit(df, df.columns)
    assert_rows_equal(
        moments.standardize(df),
        [(-1.0, 0.0, None), (None, 0.0, None), (1.0, None, None)],
    )
    assert_rows_equal(
        moments.impute(df), [(1.0, 7.0, None), (1.5, 7.0, None), (2.0, 7.0, None)]
    )


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ({0: 39_922, 1: 5_289}, {0: 7_985, 1: 1_058}),
        ({0: 7, 1: 7}, {0: 2, 1: 1}),
        ({0: 10, 1: 5}, {0: 2, 1: 1}),
        ({1: 1}, {1: 1}),
        ({}, {}),
    ],
)
def test_quotas_use_largest_remainder_method(sizes, quotas):
    assert splitting.compute_test_quotas(sizes) == quotas


@pytest.fixture
def labelled(spark):
    return spark.range(20_003).selectExpr("id", "int(id % 9 = 0) AS target")


def held_out(df, **options) -> set[tuple]:
    return set(
        collect_tuples(
            splitting.stratified_split(df, "id", **options)
            .filter("split = 'test'")
            .select("id", "target")
        )
    )


def test_split_is_exact_random_and_independent_of_row_order(labelled):
    test_rows = held_out(labelled)
    assert Counter(target for _, target in test_rows) == {0: 3_556, 1: 445}
    assert sum(id_ for id_, _ in test_rows) / len(test_rows) == pytest.approx(
        10_000, rel=0.04
    )
    assert (
        held_out(labelled.repartition(3).sortWithinPartitions(F.desc("id")))
        == test_rows
    )
    assert len(held_out(labelled, seed=7) & test_rows) == pytest.approx(
        len(test_rows) / 5, rel=0.2
    )


def test_multi_pass_boundary_search_produces_same_split(labelled, monkeypatch):
    test_rows = held_out(labelled)
    monkeypatch.setattr(splitting, "_BOUNDARY_ROWS", 2)
    assert held_out(labelled) == test_rows
    with pytest.raises(ValueError, match="unique"):
        held_out(labelled.withColumn("id", F.lit(1)))


def test_split_plan_has_no_shuffle(labelled):
    assert (
        "Exchange"
        not in splitting.stratified_split(labelled, "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_folds_are_balanced_when_class_has_fewer_rows_than_folds(spark):
    df = spark.range(106).selectExpr("string(id) AS id", "int(id < 3) AS target")
    sizes = Counter(
        collect_tuples(splitting.stratified_folds(df, "id").select("target", "fold"))
    )
    assert sorted(sizes[0, fold] for fold in range(1, 6)) == [20, 20, 21, 21, 21]
    assert sorted(sizes[1, fold] for fold in range(1, 6)) == [0, 0, 1, 1, 1]
