"""Rebalancing of a training table with SMOTE (Chawla et al., 2002), Tomek links (Tomek, 1976) or both."""

from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propense.concurrency import map_concurrently
from propense.functions.reshaping import explode_rows, named
from propense.operators.joins import broadcast_if_small
from propense.operators.neighbours import nearest_neighbours
from propense.operators.ordering import add_row_numbers
from propense.operators.splitting import SEED
from propense.sources.tables import write_table
from propense.sources.workspace import checkpoint, store

SAMPLERS = ORIGINAL, SMOTE, TOMEK, SMOTE_TOMEK = (
    "original",
    "smote",
    "tomek",
    "smote_tomek",
)

DEFAULT_K_NEIGHBOURS = 5

_SYNTHETIC_ROWS_PER_TASK = 1_000_000


def tomek_links(df: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Add ``linked_id``: the row of the other ``target`` that is this row's nearest and has it as its own nearest."""
    # Two columns of a compressed table look small enough to broadcast long after they have ceased to be.
    nearest = nearest_neighbours(df, key, features, k=1).join(
        df.select(key, "target").hint("merge"), key
    )
    # Grouping by the pair, unlike joining on the neighbour, stays even when one row is the nearest of very many.
    pairs = nearest.groupBy(
        F.least(key, "neighbour_id").alias("a"),
        F.greatest(key, "neighbour_id").alias("b"),
    )
    links = pairs.agg((F.min("target") != F.max("target")).alias("is_link")).filter(
        "is_link"
    )
    partners = links.select(
        explode_rows(
            {key: F.col(one), "linked_id": F.col(other)} for one, other in ("ab", "ba")
        )
    )
    return df.join(broadcast_if_small(partners), key, "left")


def get_retained_examples(rebalanced: DataFrame, features: list[str]) -> DataFrame:
    """(row_id, ``features``, target) of the rebalanced rows that are not removed."""
    return rebalanced.filter(~F.col("removed")).select(
        "row_id", *map(named, features), "target"
    )


class Resampler:
    """The rebalanced versions of one table with a unique ``key``, numeric ``features`` and a 0/1 ``target``.

    The table is read several times, so pass one that is stored. The samplers share one set of synthetic rows.
    Every draw is a hash of the seed and the draw's number, so results depend on neither row order nor retries.
    """

    def __init__(self, df: DataFrame, key: str, features: list[str], seed: int = SEED):
        self._rows = df.select(key, *map(named, features), "target")
        self._key = key
        self._features = features
        self._seed = seed
        self.class_sizes = {0: 0, 1: 0} | dict(df.groupBy("target").count().collect())
        self.minority = 1 if self.class_sizes[1] <= self.class_sizes[0] else 0
        self._oversampled = None
        self._oversampling = Lock()

    def rebalance(self, sampler: str) -> DataFrame:
        """(row_id, ``key``, source_id, neighbour_id, gap, ``features``, target, linked_id, removed) for every row.

        A synthetic row has no ``key``; it lies ``gap`` of the way from one minority row to one of its neighbours.
        ``tomek`` marks the majority member of each link as removed, and ``smote_tomek`` both members.
        """
        if sampler not in SAMPLERS:
            raise ValueError(
                f"Unknown sampler {sampler!r}; choose from {', '.join(SAMPLERS)}"
            )
        rows = (
            self.oversampled if sampler in (SMOTE, SMOTE_TOMEK) else self._real_rows()
        )
        if sampler in (ORIGINAL, SMOTE):
            return rows.withColumns(
                {"linked_id": F.lit(None).cast("string"), "removed": F.lit(False)}
            )
        removed = F.col("linked_id").isNotNull()
        if sampler == TOMEK:
            removed &= F.col("target") != self.minority
        linked = tomek_links(
            rows, self._key if sampler == TOMEK else "row_id", self._features
        )
        return linked.select(
            *map(named, rows.columns), "linked_id", removed.alias("removed")
        )

    def training_set(self, sampler: str, read_once: bool = False) -> DataFrame:
        """The examples that a sampler leaves. Those of ``smote`` are not stored if they are to be ``read_once``."""
        if read_once and sampler == SMOTE:
            return get_retained_examples(
                self._balanced_rows().withColumn("removed", F.lit(False)),
                self._features,
            )
        return get_retained_examples(self.rebalance(sampler), self._features)

    def known_size(self, sampler: str) -> int | None:
        """The rows of a sampler's training set, or ``None`` where only a search can tell."""
        return {
            ORIGINAL: sum(self.class_sizes.values()),
            SMOTE: 2 * self.class_sizes[1 - self.minority],
        }.get(sampler)

    def store(self, sampler: str, folder: str) -> DataFrame:
        """Write a sampler's training set as a table under ``folder``."""
        return write_table(self.training_set(sampler), f"{folder}/{sampler}")

    def store_all(self, folder: str) -> dict[str, DataFrame]:
        stored = map_concurrently(
            self._rows.sparkSession,
            lambda sampler: self.store(sampler, folder),
            SAMPLERS,
        )
        return dict(zip(SAMPLERS, stored))

    def minority_neighbours(self) -> DataFrame:
        return nearest_neighbours(
            self._minority_rows, self._key, self._features, DEFAULT_K_NEIGHBOURS
        )

    @property
    def oversampled(self) -> DataFrame:
        """The real rows and as many synthetic minority rows as make both classes equally frequent."""
        with self._oversampling:
            if self._oversampled is None:
                self._oversampled = store(self._balanced_rows(), "oversampled")
        return self._oversampled

    @cached_property
    def _minority_rows(self) -> DataFrame:
        """Stored apart, as the search and the joins read them many times and need no other row."""
        return checkpoint(self._rows.filter(F.col("target") == self.minority))

    def _balanced_rows(self) -> DataFrame:
        return self._real_rows().unionByName(
            self._synthetic_rows(), allowMissingColumns=True
        )

    def _real_rows(self) -> DataFrame:
        no_key = F.lit(None).cast(self._rows.schema[self._key].dataType)
        return self._rows.select(
            F.col(self._key).cast("string").alias("row_id"),
            self._key,
            no_key.alias("source_id"),
            no_key.alias("neighbour_id"),
            F.lit(None).cast("double").alias("gap"),
            *map(named, self._features),
            "target",
        )

    def _synthetic_rows(self) -> DataFrame:
        point = F.struct(*map(named, self._features))
        minority = self._minority_rows.select(
            F.col(self._key).alias("source_id"), point.alias("start")
        )
        sources = add_row_numbers(minority, [], ["source_id"], "source_no")
        # All copies of a point share the same few neighbours, at distance 0. Looking up the source in their place gives
        # the same features without a hot join key.
        end_id = F.when(F.col("distance") == 0, F.col("source_id")).otherwise(
            F.col("neighbour_id")
        )
        segments = (
            self.minority_neighbours()
            .withColumnRenamed(self._key, "source_id")
            .withColumn("end_id", end_id)
            .join(sources, "source_id")
            .join(minority.toDF("end_id", "end"), "end_id")
        )

        def between(name: str) -> Column:
            start = F.col("start")[name].cast("double")
            end = F.col("end")[name].cast("double")
            # The cast truncates toward zero where the feature is a whole number.
            return (
                (start + F.col("gap") * (end - start))
                .cast(self._rows.schema[name].dataType)
                .alias(name)
            )

        return (
            self._draws()
            .join(segments, ["source_no", "neighbour_rank"])
            .select(
                "row_id",
                "source_id",
                "neighbour_id",
                "gap",
                *map(between, self._features),
            )
            .withColumn("target", F.lit(self.minority))
        )

    def _draws(self) -> DataFrame:
        """(row_id, source_no, neighbour_rank, gap), all uniform and independent, for each row to be made."""
        available = self.class_sizes[self.minority]
        if available <= DEFAULT_K_NEIGHBOURS:
            raise ValueError(
                f"SMOTE needs more than {DEFAULT_K_NEIGHBOURS} minority rows, but there are {available}"
            )
        needed = self.class_sizes[1 - self.minority] - available

        def draw(purpose: str, choices: int) -> Column:
            return F.pmod(
                F.xxhash64(F.lit(f"{purpose}:{self._seed}"), "id"), F.lit(choices)
            )

        return self._rows.sparkSession.range(
            0, needed, 1, needed // _SYNTHETIC_ROWS_PER_TASK + 1
        ).select(
            F.concat(F.lit("synthetic-"), "id").alias("row_id"),
            (draw("source", available) + 1).alias("source_no"),
            (draw("neighbour", DEFAULT_K_NEIGHBOURS) + 1).alias("neighbour_rank"),
            (draw("gap", 2**53) / 2.0**53).alias("gap"),
        )
