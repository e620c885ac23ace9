"""An exact Jaccard similarity join on word shingle sets, using prefix filtering with the rarest tokens first.

Exact duplicates are removed first. Documents that could still have a match are packed into *tiles* of bounded size,
with likely matches co-located. Spark joins each document's prefix tokens to the tiles that contain them, and shuffles
the document to one group per *tile pair* (its own tile and a candidate tile). Each document pair belongs to exactly one
group, where it is filtered and verified. A near-duplicate cluster is therefore spread over many tasks, and document
pairs are never materialized as rows.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propense.llm.components import connected_components
from propense.llm.pair_filters import PrefixIndex
from propense.llm.shingles import build_frequency_ordered_sets
from propense.llm.texts import sanitize_text
from propense.operators.joins import broadcast_if_small
from propense.operators.ordering import add_running_totals
from propense.sources.workspace import store

BLOCK_BYTES = 8 << 20
TILE_DOCUMENTS = 512

# A document uses one unit of its tile's capacity per this many shingles, rounded up.
_SHINGLES_PER_BUCKET = 1024


class JaccardJoin:
    """Links the ``docs`` (doc_id, text) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words with ASCII letters lower-cased; a shorter text is one shingle.
    Shingles are compared by a 56-bit hash. A null or blank text has no shingles and matches nothing, not even its exact
    duplicates. Rows with a null id are ignored. Rows that share an id are treated as one document, using the text with
    the greatest digest.

    ``block_bytes`` and ``tile_documents`` control per-task memory use and do not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_bytes: int = BLOCK_BYTES,
        tile_documents: int = TILE_DOCUMENTS,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        rows = docs.select(
            F.col("doc_id").cast("bigint"),
            sanitize_text("text").alias("text"),
            _text_sha256().alias("digest"),
        )
        rows = rows.filter(F.col("doc_id").isNotNull())
        id_aggs = (
            F.max("digest").alias("digest"),
            F.max("bytes").alias("bytes"),
            F.count("*").alias("rows"),
        )
        versions = store(
            rows.select("doc_id", "digest", F.octet_length("text").alias("bytes")),
            "digests",
        )
        self._members = versions.groupBy("doc_id").agg(*id_aggs)
        text_aggs = (
            F.min("doc_id").alias("doc_id"),
            F.max("bytes").alias("bytes"),
            F.count("*").alias("copies"),
        )
        self._originals = store(
            self._members.groupBy("digest").agg(*text_aggs), "originals"
        )

        join_keys = ["doc_id", "digest"]
        duplicates = broadcast_if_small(
            versions.select(join_keys).join(self._originals, join_keys, "left_anti")
        )
        n_blocks = (
            self._originals.agg(F.sum("bytes")).first()[0] or 0
        ) // block_bytes + 1
        unique_docs = rows.join(duplicates, join_keys, "left_anti")
        self._sets = store(
            build_frequency_ordered_sets(
                unique_docs, shingle_words, self._threshold, n_blocks
            ),
            "shingle-sets",
        )

        candidates = self._sets.filter(F.size("tokens") > 0)
        weights = candidates.select(
            "doc_id",
            "anchor",
            F.ceil(F.col("size") / _SHINGLES_PER_BUCKET).alias("places"),
        )
        tiles = add_running_totals(
            weights.join(self._originals, "doc_id"),
            [],
            ["anchor", "doc_id"],
            ["places"],
        )
        tiles = tiles.select(
            "doc_id",
            "copies",
            F.floor(F.col("places_before") / tile_documents).alias("tile"),
        )
        self._tiled = candidates.drop("anchor").join(
            broadcast_if_small(tiles), "doc_id"
        )

    def documents(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id, n_links) for each document.

        ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of direct matches.
        Every candidate pair of distinct texts is verified exactly once. Counting matches is quadratic in the size of a
        near-duplicate cluster, though spread over many tasks; :meth:`components` avoids that cost.
        """
        prefixes = self._prefixes()
        matches = store(self._meet(self._visits(prefixes, prefixes)), "links")
        counts = matches.groupBy("doc_id").agg(F.sum("partners").alias("partners"))
        n_exact_duplicates = F.when(
            F.col("n_shingles") > 0, F.col("copies") - 1
        ).otherwise(0)
        n_links = (F.coalesce("partners", F.lit(0)) + n_exact_duplicates).alias(
            "n_links"
        )
        texts = self._texts(
            connected_components(matches.select("doc_id", "leader"))
        ).join(counts, "doc_id", "left")
        return self._for_every_copy(texts).select(
            "doc_id", "n_shingles", "component_id", n_links
        )

    def components(self) -> DataFrame:
        """Return (doc_id, component_id) as in :meth:`documents`, at a cost linear in near-duplicate cluster size.

        The first pass compares each tile only with itself and its neighbours among the tiles that share a prefix token,
        which chains a cluster together. The second pass joins only on tokens that still span several components, and
        skips comparisons within each token's largest component.
        """
        prefixes = self._prefixes()
        token_window = Window.partitionBy("token").orderBy("tile")
        adjacent_tiles = F.array_compact(
            F.array(
                F.lag("tile").over(token_window),
                "tile",
                F.lead("tile").over(token_window),
            )
        )
        candidate_tiles = (
            prefixes.select("token", "tile")
            .distinct()
            .withColumn("hosts", adjacent_tiles)
        )
        matches = self._meet(
            prefixes.join(candidate_tiles, ["token", "tile"]).select(
                "doc_id", F.explode("hosts").alias("host")
            )
        )
        initial_components = connected_components(matches.select("doc_id", "leader"))

        component_id = F.coalesce("component_id", "doc_id")
        labelled = prefixes.join(
            broadcast_if_small(initial_components), "doc_id", "left"
        ).withColumn("component_id", component_id)
        main_component = F.max_by(
            "component_id", F.struct("count", "component_id")
        ).alias("main")
        token_stats = (
            labelled.groupBy("token", "component_id")
            .count()
            .groupBy("token")
            .agg(main_component, F.count("*").alias("n"))
        )
        unresolved = store(
            labelled.join(
                broadcast_if_small(token_stats.filter(F.col("n") > 1)), "token"
            ),
            "contested",
        )
        is_main = F.col("component_id") == F.col("main")
        main_prefixes = unresolved.filter(is_main)
        other_prefixes = unresolved.filter(~is_main)
        assignments = self._visits(unresolved, other_prefixes).unionByName(
            self._visits(other_prefixes, main_prefixes)
        )
        matches = self._meet(assignments.filter(F.col("host") != F.col("tile")))
        components = connected_components(
            initial_components.union(matches.select("doc_id", "leader"))
        )
        return self._for_every_copy(self._texts(components)).select(
            "doc_id", "component_id"
        )

    def deduplicated(self) -> DataFrame:
        """Return one input row per component, the one with the smallest id. All rows with a null id are kept."""
        docs = self._docs
        dropped_ids = broadcast_if_small(
            self.components()
            .filter(F.col("doc_id") != F.col("component_id"))
            .select("doc_id")
        )
        retained = docs.join(
            dropped_ids, docs["doc_id"] == dropped_ids["doc_id"], "left_anti"
        )
        repeated_ids = broadcast_if_small(
            self._members.filter(F.col("rows") > 1).select("doc_id", "digest")
        )
        if not repeated_ids.count():
            return retained
        same_id = docs["doc_id"] == repeated_ids["doc_id"]
        canonical_rows = retained.join(
            repeated_ids,
            same_id & (_text_sha256() == repeated_ids["digest"]),
            "left_semi",
        )
        return retained.join(repeated_ids, same_id, "left_anti").union(
            canonical_rows.dropDuplicates(["doc_id"])
        )

    def _prefixes(self) -> DataFrame:
        """Return one row per prefix token, where ``remaining`` counts that token and those after it."""
        numerator, denominator = self._threshold.as_integer_ratio()
        prefix_length = (
            F.size("tokens")
            - F.ceil(F.col("size") * numerator / denominator).cast("int")
            + 1
        )
        prefix = F.posexplode(F.slice("tokens", 1, prefix_length)).alias(
            "place", "token"
        )
        entries = self._tiled.select(
            "doc_id", "tile", "size", F.size("tokens").alias("shared"), prefix
        )
        return entries.select(
            "token",
            "doc_id",
            "tile",
            "size",
            (F.col("shared") - F.col("place")).alias("remaining"),
        )

    def _visits(self, probes: DataFrame, indexed: DataFrame) -> DataFrame:
        """Return (doc_id, tile, host) for each probe and ``host`` tile whose bounds pass the length and positional filters."""
        numerator, denominator = self._threshold.as_integer_ratio()
        bounds = (
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.max("remaining").alias("most"),
        )
        index = indexed.groupBy("token", F.col("tile").alias("host")).agg(*bounds)
        size = F.col("size")
        min_size = F.col("smallest")
        max_overlap = F.least("remaining", "most").cast("bigint")
        length_filter = (F.col("largest") * denominator >= size * numerator) & (
            size * denominator >= min_size * numerator
        )
        positional_filter = (
            max_overlap * (numerator + denominator) >= (size + min_size) * numerator
        )
        return (
            probes.join(index, "token")
            .filter(length_filter & positional_filter)
            .select("doc_id", "tile", "host")
        )

    def _meet(self, assignments: DataFrame) -> DataFrame:
        threshold = self._threshold

        def verify_group(candidates: pa.Table) -> pa.Table:
            return _verify_candidate_group(threshold, candidates)

        tile_pair = {
            "first": F.least("tile", "host"),
            "second": F.greatest("tile", "host"),
        }
        candidates = (
            assignments.select("doc_id", "host")
            .distinct()
            .join(self._tiled, "doc_id")
            .withColumns(tile_pair)
        )
        return candidates.groupBy(*tile_pair).applyInArrow(
            verify_group, "doc_id bigint, leader bigint, partners bigint"
        )

    def _texts(self, components: DataFrame) -> DataFrame:
        sizes = self._sets.select("doc_id", F.col("size").alias("n_shingles"))
        texts = self._originals.join(sizes, "doc_id").join(components, "doc_id", "left")
        return texts.withColumn("component_id", F.coalesce("component_id", "doc_id"))

    def _for_every_copy(self, texts: DataFrame) -> DataFrame:
        component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")
        )
        return self._members.join(texts.drop("doc_id"), "digest").withColumn(
            "component_id", component_id
        )


def _text_sha256() -> Column:
    return F.unhex(F.sha2(sanitize_text("text"), 256))


def _verify_candidate_group(threshold: Fraction, candidates: pa.Table) -> pa.Table:
    """Verify one tile pair and return (doc_id, leader, partners) for each document with a match.

    ``leader`` is the smallest id reachable within the group. ``partners`` counts the document's matches, including
    their exact duplicates.
    """
    candidates = candidates.sort_by("tile")
    doc_ids, tiles, copies = (
        candidates[name].to_numpy() for name in ("doc_id", "tile", "copies")
    )
    first_tile = candidates["first"][0].as_py()
    second_tile = candidates["second"][0].as_py()
    index = PrefixIndex(candidates, threshold)
    second_start = np.searchsorted(tiles, second_tile)
    labels = doc_ids.copy()
    match_counts = np.zeros(len(doc_ids), np.int64)
    for row in range(second_start, len(doc_ids)):
        if len(
            matches := index.similar_to(
                row, before=row if first_tile == second_tile else second_start
            )
        ):
            match_counts[matches] += copies[row]
            match_counts[row] += copies[matches].sum()
            merged_labels = np.unique(labels[np.append(matches, row)])
            labels[np.isin(labels, merged_labels)] = merged_labels[0]
    return pa.table(
        {"doc_id": doc_ids, "leader": labels, "partners": match_counts}
    ).filter(match_counts > 0)
