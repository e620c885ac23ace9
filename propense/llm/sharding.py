"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), in Spark SQL.

Linked documents are first spread evenly and pseudo-randomly across shards. Each pass proposes moving every document to
the shard with most of its neighbours, and quotas limit the moves to keep each shard within capacity. Isolated documents
do not affect the edge cut, so they are assigned last to fill the remaining capacity.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propense.operators.joins import broadcast_if_small
from propense.operators.ordering import add_row_numbers, add_running_totals
from propense.sources.workspace import store

_ASSIGNMENT_COLUMNS = ["doc_id", "weight", "degree", "shard"]


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    weight: Column | None = None,
    max_passes: int = 12,
) -> DataFrame:
    """Return (doc_id, shard, slot) for each document, co-locating documents connected by the two-column ``links``.

    Without a ``weight``, shard row counts differ by at most one. With one, such as size in bytes, total weights are
    balanced up to the last documents assigned. ``slot`` is the zero-based index within a shard, ordered by id.
    Iteration stops after two consecutive passes without improvement, and the assignment with the fewest cut edges is
    returned. The result is deterministic.

    Rows with a null id are dropped, and duplicate ids are merged using their maximum weight. A weight that is null or
    below 1 counts as 1. Links are undirected and deduplicated; self-loops and links to unknown documents are ignored.
    A group that exceeds a shard's capacity is split.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    weight = F.greatest(F.lit(weight).cast("bigint"), F.lit(1))
    nodes = (
        docs.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(weight).alias("weight"))
    )
    edges = store(_symmetrize_edges(links, nodes), "edges")
    degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
    nodes = store(nodes.join(degrees, "doc_id", "left"), "nodes")
    is_linked = F.col("degree").isNotNull()
    total_weight, linked_weight = nodes.agg(
        F.sum("weight"), F.sum(F.when(is_linked, F.col("weight")))
    ).first()
    capacities = _split_evenly(total_weight or 0, num_shards)

    assignments = store(
        _fill_shards(
            nodes.filter(is_linked), _split_evenly(linked_weight or 0, num_shards)
        ),
        "placement",
    )
    assignments = _propagate_labels(assignments, edges, capacities, max_passes)
    all_assignments = assignments.unionByName(
        _fill_shards(
            nodes.filter(~is_linked),
            _compute_remaining_capacity(assignments, capacities),
        )
    )
    numbered = add_row_numbers(
        all_assignments.select("doc_id", "shard"), ["shard"], ["doc_id"], "slot"
    )
    return numbered.withColumn("slot", F.col("slot") - 1)


def build_group_links(docs: DataFrame, group_col: str) -> DataFrame:
    """Link each document to the lowest id with the same non-null ``group_col``, forming a star instead of a clique."""
    members = docs.select("doc_id", F.col(group_col).alias("group"))
    id_ranges = members.groupBy("group").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    multi_doc_groups = broadcast_if_small(
        id_ranges.filter(F.col("first") < F.col("last")).drop("last")
    )
    return members.join(multi_doc_groups, "group").select("doc_id", "first")


def _symmetrize_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    valid_links = links.toDF("doc_id", "neighbour").filter(
        F.col("doc_id") != F.col("neighbour")
    )
    # Materialize the ids: Spark only splits a skewed join key across tasks if the other side is not an aggregation.
    node_ids = store(nodes.select("doc_id"), "ids")
    for endpoint in valid_links.columns:
        valid_links = valid_links.join(node_ids.toDF(endpoint), endpoint, "left_semi")
    pairs = F.array(F.array("doc_id", "neighbour"), F.array("neighbour", "doc_id"))
    endpoint_cols = F.col("pair")[0].alias("doc_id"), F.col("pair")[1].alias(
        "neighbour"
    )
    return (
        valid_links.select(F.explode(pairs).alias("pair"))
        .select(*endpoint_cols)
        .distinct()
    )


def _propagate_labels(
    assignments: DataFrame, edges: DataFrame, capacities: Sequence[int], max_passes: int
) -> DataFrame:
    proposals = best = _propose_moves(assignments, edges)
    best_cut_size = _count_cut_edges(proposals)
    stalled_passes = 0
    for pass_number in range(max_passes):
        if best_cut_size == 0 or stalled_passes == 2:
            break
        stalled_passes += 1
        # Two neighbours moving at once would just swap shards. To avoid oscillation, a document only moves towards a
        # higher-degree neighbour; on alternate passes it may also move towards several lower-degree ones.
        can_move = F.col("follows_senior") | (
            (F.col("gain") > 1) & F.lit(pass_number % 2 == 1)
        )
        candidates = proposals.filter((F.col("gain") > 0) & can_move)
        quotas = broadcast_if_small(
            _compute_move_quotas(
                candidates, _compute_remaining_capacity(proposals, capacities)
            )
        )
        if quotas.count():
            proposals = _propose_moves(
                store(_apply_moves(proposals, candidates, quotas), "placement"), edges
            )
            if (cut_size := _count_cut_edges(proposals)) < best_cut_size:
                best = proposals
                best_cut_size = cut_size
                stalled_passes = 0
    return best.select(_ASSIGNMENT_COLUMNS)


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the same-shard neighbour count (``here``), the ``target`` shard with most neighbours, and the move's ``gain``."""
    priority = F.struct("degree", "doc_id")
    neighbours = assignments.select("doc_id", "shard", priority).toDF(
        "neighbour", "target", "seniority"
    )
    neighbour_counts = edges.join(neighbours, "neighbour").groupBy("doc_id", "target")
    neighbour_counts = neighbour_counts.agg(
        F.count("*").alias("there"), F.max("seniority").alias("senior")
    )
    local_count = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("there")).otherwise(0)
    ).alias("here")
    best_targets = assignments.join(neighbour_counts, "doc_id").groupBy(
        _ASSIGNMENT_COLUMNS
    )
    best_targets = best_targets.agg(
        local_count, F.max(F.struct("there", "senior", "target")).alias("best")
    )
    gain = F.col("best.there") - F.col("here")
    target_has_priority = F.col("best.senior") > priority
    proposals = best_targets.select(
        *_ASSIGNMENT_COLUMNS,
        "here",
        "best.target",
        gain.alias("gain"),
        target_has_priority.alias("follows_senior"),
    )
    return store(proposals, "wishes")


def _count_cut_edges(proposals: DataFrame) -> int:
    return (proposals.agg(F.sum(F.col("degree") - F.col("here"))).first()[0] or 0) // 2


def _compute_move_quotas(
    candidates: DataFrame, remaining_capacity: Sequence[int]
) -> DataFrame:
    """Return the weight allowed to move per (shard, target): the matched reverse flow plus a share of free capacity."""
    demand = candidates.groupBy("shard", "target").agg(F.sum("weight").alias("demand"))
    flows = demand.join(
        demand.toDF("target", "shard", "opposite"), ["shard", "target"], "left"
    )
    swapped = F.least("demand", F.coalesce("opposite", F.lit(0)))
    excess = F.col("demand") - swapped
    prior_excess = (
        F.sum(excess).over(Window.partitionBy("target").orderBy("shard")) - excess
    )
    quota = swapped + F.least(
        excess,
        F.greatest(
            F.get(F.lit(list(remaining_capacity)), F.col("target")) - prior_excess,
            F.lit(0),
        ),
    )
    return flows.select("shard", "target", quota.alias("quota")).filter(
        F.col("quota") > 0
    )


def _apply_moves(
    proposals: DataFrame, candidates: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Return the assignments after accepting candidate moves up to each quota, highest gain first."""
    ranked = candidates.join(quotas, ["shard", "target"]).withColumn(
        "loss", -F.col("gain")
    )
    ranked = add_running_totals(
        ranked, ["shard", "target"], ["loss", "doc_id"], ["weight"]
    )
    accepted = ranked.filter(F.col("weight_through") <= F.col("quota")).select(
        "doc_id", F.col("target").alias("new")
    )
    return (
        proposals.join(accepted, "doc_id", "left")
        .withColumn("shard", F.coalesce("new", "shard"))
        .select(_ASSIGNMENT_COLUMNS)
    )


def _split_evenly(total: int, num_shards: int) -> list[int]:
    return [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]


def _compute_remaining_capacity(
    assignments: DataFrame, capacities: Sequence[int]
) -> list[int]:
    loads = dict(assignments.groupBy("shard").agg(F.sum("weight")).collect())
    return [
        max(capacity - loads.get(shard, 0), 0)
        for shard, capacity in enumerate(capacities)
    ]


def _fill_shards(nodes: DataFrame, target_weights: Sequence[int]) -> DataFrame:
    """Order documents by a hash of their id and fill each shard in turn to its target weight."""
    ordered = add_running_totals(
        nodes.withColumn("draw", F.xxhash64("doc_id")),
        [],
        ["draw", "doc_id"],
        ["weight"],
    )
    upper_bounds = F.lit(list(accumulate(target_weights)))
    midpoint = F.col("weight_before") + F.shiftright("weight", 1)
    steps = F.lit(
        [2**power for power in reversed(range(len(target_weights).bit_length()))]
    )

    def bisect(shard: Column, step: Column) -> Column:
        return F.when(
            F.get(upper_bounds, shard + step - 1) <= midpoint, shard + step
        ).otherwise(shard)

    return ordered.withColumn("shard", F.aggregate(steps, F.lit(0), bisect)).select(
        _ASSIGNMENT_COLUMNS
    )
