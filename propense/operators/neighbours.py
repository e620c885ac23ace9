"""An exact k-nearest-neighbour self-join that uses spatial partitioning to compare only nearby rows.

1. A k-d tree built from a sample partitions the feature space into cells with roughly equal row counts.
2. Each row searches its own (home) cell, which gives an upper bound on the distance to its true neighbours.
3. It then searches only the other cells within that radius, and the results are merged.

Duplicate points do not cause skew: only the k + 1 with the smallest keys can be neighbours of any row, so the rest
are never shuffled. Skewed cells are salted on both sides, which bounds memory per task without dropping rows.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propense.functions.reshaping import named
from propense.operators.joins import broadcast_if_small
from propense.operators.kd_tree import KdTree, choose_splits, query_knn
from propense.shipping import register_pickle_by_value
from propense.sources.workspace import checkpoint, store

register_pickle_by_value(__name__)

# Cells depend only on the data, never on the cluster, because approximate search results depend on the cells.
_TARGET_CELL_COUNT = 32
MIN_CELL_ROWS = 10_000
MAX_CELL_ROWS = 200_000

# Exact search results do not depend on the cells, so each task processes several small cells, one at a time.
_EXACT_CELL_ROWS = 30_000

# The tree's splits are broadcast, at 24 bytes each. Beyond this many cells, cells grow and are salted instead.
MAX_CELLS = 2_000_000

# A task holds at most roughly this multiple of the target cell size, on both the query and the candidate side.
_SKEW_FACTOR = 4

_SAMPLE_PER_CELL = 64

# A task splits a cell into at most this many subcells, which bounds the number of sampled rows it holds.
_FAN_OUT = 1_000


def nearest_neighbours(
    df: DataFrame,
    key: str,
    features: list[str],
    k: int,
    reach: float = 1.0,
    cell_rows: int | None = None,
) -> DataFrame:
    """Return (``key``, neighbour_rank, neighbour_id, distance) for up to ``k`` nearest other rows of each row.

    Distance is Euclidean over ``features``, which must be non-null. Ties go to the smaller ``key``, which must be
    unique. With ``reach`` below 1, regions beyond that fraction of the search radius are pruned. The search is then
    faster but approximate: reported distances are still exact, and each is at most ``1 / reach`` times the distance to
    the true neighbour of the same rank.
    """
    columns = [named(name) for name in features]
    # Integers are half the size of doubles in a shuffle, so they are only widened at search time.
    coord_type = (
        "int"
        if all(data_type == "int" for _, data_type in df.select(*columns).dtypes)
        else "double"
    )
    point = F.array(*[column.cast(coord_type) for column in columns]).alias("point")
    copy_no = (
        F.row_number()
        .over(Window.partitionBy(F.xxhash64(*columns), *columns).orderBy(key))
        .alias("copy_no")
    )
    numbered_df = df.select(F.col(key).alias("id"), *columns, copy_no)
    capped_df = store(numbered_df.filter(F.col("copy_no") <= k + 1), "points")
    neighbours_df = _search(capped_df.select("id", point), k, reach, cell_rows)

    # For duplicates beyond the first k + 1, the neighbours are the first k rows with the same point.
    hot_points = capped_df.join(
        broadcast_if_small(capped_df.filter(F.col("copy_no") > k)),
        features,
        "left_semi",
    )
    first_ids = hot_points.groupBy(*columns).agg(
        F.sort_array(F.collect_list("id")).alias("first_ids")
    )
    duplicate_neighbours_df = (
        df.select(F.col(key).alias("id"), *columns)
        .join(broadcast_if_small(first_ids), features)
        .filter(F.col("id") > F.col("first_ids")[k])
        .select(
            "id",
            F.posexplode(F.slice("first_ids", 1, k)).alias("place", "neighbour_id"),
        )
        .select(
            "id",
            (F.col("place") + 1).alias("neighbour_rank"),
            "neighbour_id",
            F.lit(0.0).alias("distance"),
        )
    )
    return neighbours_df.unionByName(duplicate_neighbours_df).withColumnRenamed(
        "id", key
    )


def _search(rows: DataFrame, k: int, reach: float, cell_rows: int | None) -> DataFrame:
    """Return (id, neighbour_rank, neighbour_id, distance) for materialized rows of (id, point)."""
    row_count = rows.count()
    task_rows, cell_rows = (
        (cell_rows, cell_rows)
        if cell_rows
        else _choose_task_and_cell_sizes(row_count, reach)
    )
    tree = _partition_into_cells(
        rows, row_count, max(cell_rows, row_count // MAX_CELLS)
    )
    candidates = store(rows.withColumn("cell", _assign_cell(tree)), "cells")

    # Search for k + 1 neighbours, because each row also matches itself.
    search = _CellSearch(
        candidates,
        k + 1,
        reach,
        _SKEW_FACTOR * cell_rows,
        tasks=row_count // task_rows + 1,
    )
    results = search.at_home(tree)
    if row_count > cell_rows:
        home_results = checkpoint(results)
        cross_cell_queries = home_results.select(
            "id", "point", "limit", F.explode("visits").alias("cell")
        )
        results = home_results.unionByName(search.visit(cross_cell_queries))

    pairs = results.select("id", F.inline("neighbours")).filter("id <> neighbour_id")
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("squared_distance", "neighbour_id")
    )
    ranked = pairs.withColumn("neighbour_rank", rank).filter(
        F.col("neighbour_rank") <= k
    )
    return ranked.select(
        "id",
        "neighbour_rank",
        "neighbour_id",
        F.sqrt("squared_distance").alias("distance"),
    )


def _choose_task_and_cell_sizes(row_count: int, reach: float) -> tuple[int, int]:
    """Return the target number of rows per task and per cell."""
    task_rows = min(max(row_count // _TARGET_CELL_COUNT, MIN_CELL_ROWS), MAX_CELL_ROWS)
    return task_rows, task_rows if reach < 1 else min(task_rows, _EXACT_CELL_ROWS)


def _partition_into_cells(rows: DataFrame, row_count: int, cell_rows: int) -> Broadcast:
    """Build and broadcast a k-d tree, refining it from denser samples until cells have about ``cell_rows`` rows."""

    def split_cell(group_key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        # Sorting and deduplicating the points makes the splits independent of row order and duplicates.
        new_splits = choose_splits(
            np.unique(_points(sample["point"]), axis=0),
            _SAMPLE_PER_CELL,
            group_key[0].as_py(),
        )
        schema = pa.schema(
            {"node": pa.int64(), "axis": pa.int64(), "cut": pa.float64()}
        )
        return pa.Table.from_pylist(
            [dict(zip(schema.names, split)) for split in new_splits], schema
        )

    sc = rows.sparkSession.sparkContext
    splits, rows_per_cell = [], row_count
    while True:
        tree = sc.broadcast(tuple(KdTree.of(splits)))
        if rows_per_cell <= cell_rows:
            return tree
        rows_per_cell = max(cell_rows, rows_per_cell // _FAN_OUT)
        sample = rows.filter(
            F.xxhash64("id") / 2.0**64 + 0.5 <= _SAMPLE_PER_CELL / rows_per_cell
        )
        by_cell = sample.select("point", _assign_cell(tree).alias("cell")).groupBy(
            "cell"
        )
        splits += map(
            tuple,
            by_cell.applyInArrow(
                split_cell, "node long, axis long, cut double"
            ).collect(),
        )


def _assign_cell(tree: Broadcast) -> Column:
    @F.arrow_udf("long")
    def find_cell(points: pa.Array) -> pa.Array:
        return pa.array(KdTree(*tree.value).leaf_of(_points(points)))

    return find_cell("point")


class _CellSearch:
    """Runs per-cell k-NN queries on ``candidates`` (id, point, cell), returning (id, point, limit, neighbours, visits).

    A cell's queries are split into shards and its candidates into blocks, each of about ``group_rows`` rows. Every
    shard is searched against every block.
    """

    def __init__(
        self, candidates: DataFrame, k: int, reach: float, group_rows: int, tasks: int
    ):
        self._candidates = candidates
        self._k = k
        self._reach = reach
        self._group_rows = group_rows
        self._tasks = tasks
        self._blocks = checkpoint(self._parts(candidates, "blocks"))

    def at_home(self, tree: Broadcast) -> DataFrame:
        """Find each candidate's neighbours in its own cell. ``visits`` lists the other cells left to search."""
        counts = self._blocks.withColumn("shards", F.col("blocks"))
        # A block's rows are also the queries of the shard with the same number, so they need not be shuffled twice.
        skewed_queries = _salt(
            self._candidates, counts.filter("blocks > 1"), "shard", "block"
        )
        return self._run(skewed_queries.filter("shard <> block"), counts, tree)

    def visit(self, queries: DataFrame) -> DataFrame:
        """Find neighbours for each query (id, point, limit, cell) in the cell it specifies."""
        counts = checkpoint(self._parts(queries, "shards").join(self._blocks, "cell"))
        return self._run(_salt(queries, counts, "shard", "block"), counts, None)

    def _parts(self, side: DataFrame, output_col: str) -> DataFrame:
        return side.groupBy("cell").agg(
            F.ceil(F.count("*") / self._group_rows).alias(output_col)
        )

    def _run(
        self, queries: DataFrame, counts: DataFrame, home_tree: Broadcast | None
    ) -> DataFrame:
        k, reach = self._k, self._reach

        def search_block(
            group_key: tuple[pa.Scalar, ...], shard: pa.Table, block: pa.Table
        ) -> pa.Table:
            _, block_no, shard_no = (scalar.as_py() for scalar in group_key)
            block = block.sort_by("id")
            if home_tree:
                shard = block if shard_no == block_no else shard
                shard = shard.append_column(
                    "limit", pa.array(np.full(len(shard), np.inf))
                )
            # A query runs against every block of a salted cell, so only the first block routes it to other cells.
            tree = (
                KdTree(*home_tree.value)
                if home_tree and block_no == 0
                else KdTree.of([])
            )
            return _search_block(shard, block, tree, k, reach)

        group_cols = ["cell", "block", "shard"]
        sides = (queries, _salt(self._candidates, counts, "block", "shard"))
        left, right = (
            side.repartition(self._tasks, *group_cols).groupBy(*group_cols)
            for side in sides
        )
        dtypes = dict(queries.dtypes)
        return left.cogroup(right).applyInArrow(
            search_block,
            f"id {dtypes['id']}, point {dtypes['point']}, limit double, "
            f"neighbours array<struct<neighbour_id: {dtypes['id']}, squared_distance: double>>, visits array<long>",
        )


def _salt(side: DataFrame, counts: DataFrame, salt_col: str, other: str) -> DataFrame:
    """Hash each cell's rows into ``salt_col`` buckets and replicate them across all ``other`` buckets."""
    # Re-alias the columns, because Spark cannot disambiguate two sides of a cogroup that share the same lineage.
    return side.join(F.broadcast(counts), "cell").select(
        *[F.col(name).alias(name) for name in side.columns],
        F.pmod(F.hash("id"), F.col(f"{salt_col}s")).alias(salt_col),
        F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other),
    )


def _search_block(
    queries: pa.Table, block: pa.Table, tree: KdTree, k: int, reach: float
) -> pa.Table:
    ids = block["id"].combine_chunks()
    query_points = _points(queries["point"])
    neighbour_type = pa.struct(
        {"neighbour_id": ids.type, "squared_distance": pa.float64()}
    )
    schema = pa.schema(
        {
            "id": ids.type,
            "point": pa.list_(queries["point"].type.value_type),
            "limit": pa.float64(),
            "neighbours": pa.list_(neighbour_type),
            "visits": pa.list_(pa.int64()),
        }
    )
    if not len(queries):
        return schema.empty_table()

    limits = queries["limit"].to_numpy().copy()
    results = []
    for chunk, query_idx, point_idx, sq_dists in query_knn(
        _points(block["point"]), query_points, limits, k, reach
    ):
        neighbours = pa.StructArray.from_arrays(
            [ids.take(point_idx), pa.array(sq_dists)], fields=list(neighbour_type)
        )
        routed_idx, target_cells = tree.other_leaves_within(
            query_points[chunk], limits[chunk] * reach**2
        )
        columns = [
            queries["id"].take(chunk),
            # Keep the point only for queries that still have other cells to search.
            queries["point"].take(
                pa.array(chunk, mask=np.bincount(routed_idx, minlength=len(chunk)) == 0)
            ),
            limits[chunk],
            _build_list_array(query_idx, neighbours, len(chunk)),
            _build_list_array(routed_idx, pa.array(target_cells), len(chunk)),
        ]
        results.append(pa.table(columns, schema=schema))
    return pa.concat_tables(results)


def _build_list_array(
    parent_idx: np.ndarray, items: pa.Array, length: int
) -> pa.ListArray:
    """Group ``items`` into ``length`` lists, where ``parent_idx`` gives the list index of each item."""
    order = np.argsort(parent_idx, kind="stable")
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_idx[order], np.arange(length + 1)), items.take(order)
    )


def _points(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    coordinates = (
        combined.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False)
    )
    if not np.isfinite(coordinates).all():
        raise ValueError(
            "A neighbour search needs features without null, NaN or infinite values"
        )
    return coordinates.reshape(len(combined), -1 if len(combined) else 0)
