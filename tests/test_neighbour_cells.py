from propense.operators import neighbours


def test_exact_search_cell_size_stays_constant_as_table_grows():
    cell_sizes = {
        neighbours._choose_task_and_cell_sizes(row_count, reach=1.0)[1]
        for row_count in (10**6, 10**7, 10**9)
    }
    assert len(cell_sizes) == 1 and cell_sizes.pop() < 10**6 // 32
    assert (
        neighbours._choose_task_and_cell_sizes(10**9, reach=0.6)[1]
        == neighbours.MAX_CELL_ROWS
    )


def test_only_cross_cell_queries_retain_point_column(spark):
    points_df = spark.range(20).selectExpr(
        "id", "array(int(id)) AS point", "bigint(2 + int(id > 9)) AS cell"
    )
    kd_tree_broadcast = spark.sparkContext.broadcast(
        tuple(neighbours.KdTree.of([(1, 0, 9.5)]))
    )
    results = (
        neighbours._CellSearch(points_df, 2, 1.0, group_rows=100, tasks=2)
        .at_home(kd_tree_broadcast)
        .collect()
    )
    assert sorted(row.id for row in results) == list(range(20))
    assert {row.id: (row.point, row.visits) for row in results if row.point} == {
        9: ([9], [3]),
        10: ([10], [2]),
    }


def test_search_reads_points_from_parquet(spark, monkeypatch):
    captured_dfs = []
    original_search = neighbours._search
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda df, *args: captured_dfs.append(df) or original_search(df, *args),
    )
    result_df = neighbours.nearest_neighbours(
        spark.range(5).selectExpr("id AS key", "id * id AS x"), "key", ["x"], 1
    )
    assert sorted((row.key, row.neighbour_id) for row in result_df.collect()) == [
        (0, 1),
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
    ]
    assert captured_dfs[0].inputFiles() and all(
        path.endswith(".parquet") for path in captured_dfs[0].inputFiles()
    )
