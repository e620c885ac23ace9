import itertools
from datetime import date
from types import SimpleNamespace

import pytest

from propense.concurrency import map_concurrently
from propense.sources.documents import read_document, write_document
from propense.sources.tables import read_csv, read_table, write_csv
from propense.sources.text import read_lines
from propense.sources.workspace import checkpoint, new_work_folder, get_shared_folder
from tests.helpers import assert_rows_equal, table, collect_tuples


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    # Synthetic fragments that CSV writers and readers often corrupt.
    fragments = [
        "",
        " ",
        "\t",
        ",",
        '"',
        '""',
        "\\",
        '\\"',
        "\n",
        "\r",
        "\r\n",
        "#",
        "\x00",
        "\ufeff",
        "NULL",
        "05",
        "é💼",
    ]
    texts = [
        None,
        *{"".join(parts) for parts in itertools.product(fragments, repeat=3)},
        "long " * 50_000,
        "first",
    ]
    rows = [(text, number, text) for number, text in enumerate(texts)] + [
        (None, None, None)
    ]
    df = table(spark, "first string, number int, last string", *rows).repartition(3)
    write_csv(table(spark, "stale int", (1,)), str(tmp_path / "export"))
    write_csv(df, str(tmp_path / "export"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "export"), df.schema), rows)


def test_csv_table_reads_column_names_from_header(spark, tmp_path):
    (tmp_path / "table.csv").write_bytes(b"note,age\r\n05,41\r\n")
    typed_df = read_table(
        spark, str(tmp_path / "table.csv"), "csv", {"age": "int", "absent": "int"}
    )
    assert (typed_df.dtypes, collect_tuples(typed_df)) == (
        [("note", "string"), ("age", "int")],
        [("05", 41)],
    )
    assert collect_tuples(read_table(spark, str(tmp_path / "table.csv"), "csv")) == [
        (5, 41)
    ]


def test_csv_without_multiline_values_is_split_across_partitions(
    spark, tmp_path, setting
):
    (tmp_path / "table.csv").write_text("\n".join(["age", *map(str, range(1_000))]))
    setting("spark.sql.files.maxPartitionBytes", 1_000)
    ages_df = read_table(
        spark, str(tmp_path / "table.csv"), "csv", {"age": "int"}, line_breaks=False
    )
    assert ages_df.rdd.getNumPartitions() > 1
    assert_rows_equal(ages_df, [(age,) for age in range(1_000)])


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table"):
        read_table(spark, str(tmp_path / "nothing"))


def test_write_document_overwrites_existing_file(spark, tmp_path):
    path = str(tmp_path / "deep" / "note.json")
    write_document(spark, path, {"text": "a long first version"})
    write_document(spark, path, {"day": date(2025, 1, 2), "text": "é"})
    assert read_document(spark, path) == {"day": "2025-01-02", "text": "é"}
    assert [file.name for file in (tmp_path / "deep").glob("[!.]*")] == ["note.json"]


def test_baseline_is_immutable_after_first_successful_write(spark, project):
    with pytest.raises(Exception, match="made-up failure"):
        project.baseline.offer(
            spark.range(3).selectExpr(
                "if(id = 2, raise_error('made-up failure'), id) AS id"
            )
        )
    assert not project.baseline.exists()
    assert [project.baseline.offer(spark.range(size)) for size in (2, 5)] == [
        True,
        False,
    ]
    assert project.baseline.read().count() == 2


def test_lines_are_numbered_consecutively_across_file_splits(
    spark, tmp_path, setting, as_on_a_cluster
):
    setting("spark.sql.files.maxPartitionBytes", 300)
    files = {
        "a.txt": [f"line {number}" for number in range(200)],
        "b.txt": ["head", "", "tail"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    expected = [
        (number, text)
        for lines in files.values()
        for number, text in enumerate(lines, 1)
    ]
    actual = collect_tuples(
        read_lines(spark, str(tmp_path))
        .orderBy("line_id")
        .select("line_id", "line_no", "line_text")
    )
    assert actual == [(line_id, *line) for line_id, line in enumerate(expected, 1)]


def test_work_folders_and_checkpoints_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_work_folder(spark, "job").startswith(checkpoint_dir)
    assert (
        checkpoint(spark.range(3)).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])


def test_small_files_are_packed_into_few_partitions(spark, tmp_path, setting):
    num_files = 20 * spark.sparkContext.defaultParallelism
    for number in range(num_files):
        (tmp_path / f"{number:05}.csv").write_text(f"header\n{number}\n")
    setting("spark.sql.files.maxPartitionBytes", "16m")
    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() <= num_files // 10
    actual = collect_tuples(
        lines_df.filter("line_no = 2").orderBy("line_id").select("line_id", "line_text")
    )
    assert actual == [(2 * number + 2, str(number)) for number in range(num_files)]
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
