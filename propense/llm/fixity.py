"""Merkle-tree fixity audit for replicas of a WARC collection.

Each record is a leaf whose *address* is its file name's hash followed by its offset. An internal node is an address
prefix and hashes its children in order. The levels are 64 KiB ranges, 16 MiB ranges, files, file buckets and the root.
Replicas with equal roots are byte-identical. Otherwise only the children of mismatched nodes are compared, down to the
records.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propense.llm.warc import SPLIT_BYTES, hash_records
from propense.operators.joins import broadcast_if_small

# Address prefix length at each level, in hex digits. A full address has 32 digits for the file and 12 for the offset.
_LEVEL_PREFIX_LENGTHS = (0, 3, 32, 38, 40, 44)
_ROOT = _LEVEL_PREFIX_LENGTHS[0]
_LEAVES = _LEVEL_PREFIX_LENGTHS[-1]


@dataclass(frozen=True)
class MerkleTree:
    """A replica's Merkle tree, stored as one table per level. An older tree can serve as a replica in a later audit."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        replica_path: str,
        folder: str,
        split_bytes: int = SPLIT_BYTES,
    ) -> "MerkleTree":
        """Read the WARC files under ``replica_path`` once and write their tree to a new ``folder``."""
        tree = cls(spark, folder)
        address = F.concat(
            F.substring(F.sha2("file", 256), 1, 32), F.lpad(F.hex("offset"), 12, "0")
        )
        tree._write(
            _LEAVES,
            hash_records(spark, replica_path, split_bytes).withColumn("node", address),
        )
        for child_length, prefix_length in pairwise(reversed(_LEVEL_PREFIX_LENGTHS)):
            child = F.unhex(
                F.concat(F.substr("node", F.lit(prefix_length + 1)), "digest")
            )
            digest = F.sha2(
                F.array_join(
                    F.transform(F.sort_array(F.collect_list(child)), F.hex), ""
                ),
                256,
            )
            parents = (
                tree.level(child_length)
                .groupBy(F.substring("node", 1, prefix_length))
                .agg(digest)
            )
            tree._write(prefix_length, parents.toDF("node", "digest"))
        return tree

    def root(self) -> str | None:
        """Return the root digest, or ``None`` if the replica contains no bytes."""
        root_row = self.level(_ROOT).first()
        return root_row and root_row.digest

    def level(self, prefix_length: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/level-{prefix_length}")

    def _write(self, prefix_length: int, nodes: DataFrame) -> None:
        nodes.write.parquet(f"{self.folder}/level-{prefix_length}", compression="zstd")


def audit_replicas(trees: Mapping[str, MerkleTree]) -> DataFrame:
    """Return (replica, file, offset, length, record_id, url, finding) wherever a replica differs from the majority.

    The finding is ``altered``, ``missing``, ``unexpected``, ``moved`` (intact, but shifted by bytes inserted or deleted
    before it) or ``disputed``. A record is disputed in every replica when no version has a majority, as with any
    difference between just two replicas. Missing and empty files are reported as missing records. Identical replicas,
    including empty ones, produce no rows.
    """
    if len(trees) < 2:
        raise ValueError("An audit compares at least two replicas")
    nodes = _union_replica_levels(trees, _ROOT)
    for parent_length, prefix_length in pairwise(_LEVEL_PREFIX_LENGTHS):
        differs = (F.min("digest") != F.max("digest")) | (F.count("*") < len(trees))
        compared = nodes.groupBy(F.col("node").alias("parent")).agg(
            differs.alias("differs")
        )
        mismatched = broadcast_if_small(compared.filter("differs").select("parent"))
        if not mismatched.count():
            return _compare_to_majority(
                _union_replica_levels(trees, _LEAVES).filter(F.lit(False)), list(trees)
            )
        nodes = _union_replica_levels(trees, prefix_length).join(
            mismatched, F.substring("node", 1, parent_length) == F.col("parent"), "semi"
        )
    return _compare_to_majority(nodes, list(trees))


def _union_replica_levels(
    trees: Mapping[str, MerkleTree], prefix_length: int
) -> DataFrame:
    levels = [
        tree.level(prefix_length).withColumn("replica", F.lit(name))
        for name, tree in trees.items()
    ]
    return reduce(DataFrame.unionByName, levels)


def _compare_to_majority(leaves: DataFrame, replicas: list[str]) -> DataFrame:
    """Classify discrepancies by majority vote at each address, counting an absent record as a version of its own."""
    record_map = F.map_from_entries(
        F.collect_list(
            F.struct("replica", F.struct("digest", "length", "record_id", "url"))
        )
    )
    versions = F.array(*[F.try_element_at("held", F.lit(name)) for name in replicas])
    addresses = (
        leaves.groupBy("file", "offset")
        .agg(record_map.alias("held"))
        .withColumn("versions", versions)
    )
    majority_versions = F.filter(
        "versions",
        lambda v: 2 * F.size(F.filter("versions.digest", v["digest"].eqNullSafe))
        > len(replicas),
    )
    by_replica = F.explode(F.map_from_arrays(F.lit(replicas), "versions")).alias(
        "replica", "found"
    )
    replica_records = addresses.select(
        "file", "offset", majority_versions.alias("winners"), by_replica
    )

    actual = F.col("found")
    expected = F.get("winners", 0)
    is_disputed = F.size("winners") == 0
    finding = (
        F.when(is_disputed, "disputed")
        .when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
    )
    discrepancies = replica_records.filter(
        is_disputed | ~actual["digest"].eqNullSafe(expected["digest"])
    ).withColumns(
        {
            "record": F.coalesce(expected, actual),
            "finding": finding.otherwise("altered"),
        }
    )
    digest_window = Window.partitionBy("replica", "file", "record.digest")
    is_missing = F.col("finding") == "missing"
    is_unexpected = F.col("finding") == "unexpected"
    is_balanced = F.count_if(is_missing).over(digest_window) == F.count_if(
        is_unexpected
    ).over(digest_window)
    return (
        discrepancies.withColumn(
            "has_moved", is_balanced & (is_missing | is_unexpected)
        )
        .filter(~(F.col("has_moved") & is_missing))
        .withColumn(
            "finding", F.when(F.col("has_moved"), "moved").otherwise(F.col("finding"))
        )
        .select(
            "replica",
            "file",
            "offset",
            "record.length",
            "record.record_id",
            "record.url",
            "finding",
        )
    )
