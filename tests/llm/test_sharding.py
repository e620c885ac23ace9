import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from propense.llm import queries
from propense.llm.sharding import assign_shards, build_group_links
from tests.helpers import assert_rows_equal, table, collect_tuples
from tests.llm.corpus import LONG_TEXT, documents, with_extra_columns

LINKS_SCHEMA = "one bigint, other bigint"


def get_shard_assignments(sharded_df, num_shards: int) -> dict[int, int]:
    """Return a mapping from doc_id to shard, after asserting that each shard's slots are contiguous."""
    rows = collect_tuples(sharded_df.select("doc_id", "shard", "slot"))
    slots_by_shard = defaultdict(list)
    for _, shard, slot in sorted(rows):
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(num_shards)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({row[0] for row in rows}) == len(rows)
    return {doc_id: shard for doc_id, shard, _ in rows}


def shard_size_range(shard_by_doc: dict[int, int], num_shards: int) -> int:
    counts = Counter(shard_by_doc.values())
    return max(counts.values()) - min(counts[shard] for shard in range(num_shards))


def test_label_propagation_reduces_edge_cut_and_keeps_shards_balanced(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(200)
        for _ in range(3)
    ]
    args = spark.range(222).toDF("doc_id"), table(spark, LINKS_SCHEMA, *edges), 4
    before, after = (
        get_shard_assignments(assign_shards(*args, max_passes=passes), 4)
        for passes in (0, 5)
    )
    cut_before, cut_after = (
        sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges)
        for shard_by_doc in (before, after)
    )
    assert (
        len(after) == 222
        and shard_size_range(after, 4) <= 1
        and cut_after < cut_before / 3
    )


def test_oversized_group_fills_one_shard_and_overflows(spark, as_on_a_cluster):
    docs = documents(
        spark, ["same"] * 30 + [None, None, "", LONG_TEXT, *map(str, range(27))]
    )
    shard_by_doc = get_shard_assignments(
        assign_shards(docs, build_group_links(docs, "text"), 4), 4
    )
    assert len(shard_by_doc) == 61 and shard_size_range(shard_by_doc, 4) <= 1
    assert sum(shard_by_doc[doc_id] == shard_by_doc[0] for doc_id in range(30)) >= 15


def test_balances_weights_and_assigns_edge_case_rows(spark):
    rows = [(doc_id, 1 + doc_id % 20) for doc_id in range(300)]
    docs = table(
        spark,
        "doc_id bigint, size int",
        *rows,
        rows[0],
        (1, None),
        (None, 5),
        (300, None),
        (301, -4)
    )
    edges_df = table(
        spark, LINKS_SCHEMA, (1, 2), (2, 1), (1, 2), (3, 3), (4, 999), (None, 5)
    )
    sharded_df = assign_shards(
        with_extra_columns(docs, "shard weight slot"), edges_df, 5, weight=F.col("size")
    )
    shard_by_doc = get_shard_assignments(sharded_df, 5)
    shard_weights = Counter()
    for doc_id, size in rows:
        shard_weights[shard_by_doc[doc_id]] += size
    assert set(shard_by_doc) == set(range(302)) and shard_by_doc[1] == shard_by_doc[2]
    assert max(shard_weights.values()) - min(shard_weights.values()) <= 40


def test_fewer_documents_than_shards(spark):
    for count in (0, 3):
        sharded_df = assign_shards(
            spark.range(count).toDF("doc_id"), table(spark, LINKS_SCHEMA), 8
        )
        assert len(set(get_shard_assignments(sharded_df, 8).values())) == count


def test_corpus_shards_are_balanced_and_colocate_duplicates(spark, data_dir, database):
    sharded_df = queries.balanced_shards(spark, data_dir).checkpoint()
    texts = database.sql(
        "SELECT doc_id, encode(coalesce(text, '')) FROM documents"
    ).fetchall()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)
    shard_by_doc = get_shard_assignments(sharded_df, 24)
    assert shard_size_range(shard_by_doc, 24) <= 1
    assert len({(text, shard_by_doc[doc_id]) for doc_id, text in texts}) == len(
        {text for _, text in texts}
    )
