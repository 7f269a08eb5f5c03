"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Linked documents are first distributed evenly, ordered so that those with the same smallest
neighbour are adjacent. In each pass, a document proposes a move to the shard holding most of its
neighbours, and moves if the quotas allow it (after Ugander and Backstrom, 2013). Quotas apply to a
shard's net change, so full shards can still swap documents. Isolated documents do not affect the
edge cut, so they are assigned last to balance the shards. The work is done with DataFrames: moves
are admitted in groups, and the driver collects totals for only a bounded number of groups.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyport.folders import Scratch
from tallyport.functions.expressions import named_columns
from tallyport.llm.text import select_texts
from tallyport.operators.joins import look_up
from tallyport.operators.running import total_before
from tallyport.session import checkpointed

log = logging.getLogger(__name__)

# Size of a row in bytes: its text plus its id.
DOCUMENT_SIZE = "coalesce(octet_length(text), 0) + 8L"
# Target size of a move group as a fraction of the corpus. A group has at least one document.
_MOVE_GROUP_FRACTION = 2e-5
# Only this many top-ranked move groups are considered per pass. The rest are retried in the next.
_MOVE_GROUPS_PER_PASS = 100_000


def exact_duplicate_edges(documents: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` from each duplicate to the smallest id with the same text.

    Each group of duplicates forms a star graph.
    """
    digests = checkpointed(
        select_texts(documents).selectExpr("doc_id AS a", "unhex(md5(text)) AS key")
    )
    canonical_ids = digests.groupBy("key").agg(*named_columns(b="min(a)"))
    return look_up(digests, canonical_ids, ["key"]).filter("a <> b").select("a", "b")


def shard_documents(
    documents: DataFrame, edges: DataFrame, num_shards: int, slack: float = 0.02
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (the 0-based position in the shard) to ``documents``.

    ``edges(a, b)`` are undirected id pairs. Duplicate edges add weight; self-loops and edges with
    null or unknown ids are ignored. Each pass is logged and reduces the edge cut, until the quotas
    admit no improving move. Use ``find_cross_shard_edges`` to list the edges that remain cut.

    No move takes a shard further than ``slack`` from the mean size, so a group that is too large
    for one shard stays split. Sizes can deviate beyond that by the documents at a shard's two
    boundaries. Rows with the same id share a shard, and each gets its own slot. Ties between shards
    and between moves are broken by id hashes, so input order and partitioning have no effect.
    """
    if num_shards < 1 or slack < 0:
        raise ValueError("There must be a shard, and slack must not be negative")
    with Scratch(documents.sparkSession) as scratch:
        nodes = scratch.keep(
            select_texts(documents)
            .groupBy("doc_id")
            .agg(*named_columns(size=f"sum({DOCUMENT_SIZE})", rows="count(*)"))
        )
        assigned = checkpointed(
            _assign_shards(nodes, edges, num_shards, slack, scratch)
        )
        with_slots = total_before(
            assigned, "slot", "rows", ["xxhash64(doc_id)", "doc_id"], ["shard"]
        )
    assignments = with_slots.selectExpr(
        "doc_id AS _placed_id", "struct(shard, slot) AS _place"
    )
    id_window = Window.partitionBy(documents["doc_id"]).orderBy(documents["doc_id"])
    return (
        documents.withColumn("size", F.expr(DOCUMENT_SIZE))
        .join(assignments, documents["doc_id"] == assignments["_placed_id"])
        .withColumn("shard", assignments["_place"]["shard"])
        .withColumn(
            "slot", assignments["_place"]["slot"] + F.row_number().over(id_window) - 1
        )
        .drop(assignments["_placed_id"], assignments["_place"])
    )


def find_cross_shard_edges(sharded: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``edges`` whose endpoints are in different shards."""
    assignments = sharded.select("doc_id", "shard").distinct()
    for endpoint in "ab":
        edges = look_up(
            edges, assignments.toDF(endpoint, f"_shard_of_{endpoint}"), [endpoint]
        )
    return edges.filter("_shard_of_a <> _shard_of_b").select("a", "b")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. ``path`` must not already exist."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


@dataclass
class ShardQuotas:
    """Tracks the bytes of linked documents per shard and the bounds that moves must respect."""

    loads: list[int]
    floor: float
    ceiling: float

    def admit(self, move_groups: Sequence[Row]) -> list[Row]:
        """Apply and return the move groups that fit the quotas.

        Each group moves ``bytes`` from ``shard`` to ``wanted``; groups must be ordered best first.
        All are applied tentatively, so that opposing or cyclic moves offset each other. A shard
        that is out of bounds then rolls back its worst groups, which may cascade to other shards.
        Finally, any rolled-back group that now fits is reapplied.
        """
        bounds = [
            (min(self.floor, load), max(self.ceiling, load)) for load in self.loads
        ]
        incoming = defaultdict(list)
        outgoing = defaultdict(list)
        admitted = set(move_groups)
        for group in move_groups:
            self._move(group, group.bytes)
            incoming[group.wanted].append(group)
            outgoing[group.shard].append(group)
        pending_shards = list(range(len(bounds)))
        while pending_shards:
            low, high = bounds[shard := pending_shards.pop()]
            while not low <= self.loads[shard] <= high:
                group = (incoming if self.loads[shard] > high else outgoing)[
                    shard
                ].pop()
                if group in admitted:
                    admitted.remove(group)
                    self._move(group, -group.bytes)
                    pending_shards += [group.shard, group.wanted]
        for group in move_groups:
            surplus = self.loads[group.shard] - self.floor
            headroom = self.ceiling - self.loads[group.wanted]
            if group not in admitted and group.bytes <= min(surplus, headroom):
                admitted.add(group)
                self._move(group, group.bytes)
        return [group for group in move_groups if group in admitted]

    def _move(self, group: Row, num_bytes: int) -> None:
        self.loads[group.shard] -= num_bytes
        self.loads[group.wanted] += num_bytes


def _assign_shards(
    nodes: DataFrame, edges: DataFrame, num_shards: int, slack: float, scratch: Scratch
) -> DataFrame:
    """Assign a ``shard`` to each node by balanced label propagation."""
    adjacency = scratch.keep(
        edges.filter("a <> b")
        .selectExpr(
            "stack(2, bigint(a), bigint(b), bigint(b), bigint(a)) AS (doc_id, neighbour)"
        )
        .join(nodes.selectExpr("doc_id AS neighbour"), "neighbour", "left_semi")
    )
    degrees = adjacency.groupBy("doc_id").agg(
        *named_columns(degree="count(*)", label="min(least(doc_id, neighbour))")
    )
    nodes = scratch.keep(nodes.join(degrees, "doc_id", "left"))
    totals = nodes.selectExpr(
        "sum(size)", "sum(IF(degree IS NULL, size, 0))", "sum(degree)"
    )
    total_bytes, isolated_bytes, total_degree = (value or 0 for value in totals.first())
    # As long as the linked documents stay between this floor and the ceiling, there are enough
    # isolated documents to bring every shard within the slack.
    floor = max(0, ((1 - slack) * total_bytes - 2 * isolated_bytes) / num_shards)

    scratch.size_for(total_degree)
    linked_nodes = scratch.keep(
        _distribute_nodes(
            nodes.filter("degree > 0"), total_bytes - isolated_bytes, [0] * num_shards
        )
    )
    quotas = ShardQuotas(
        _shard_loads(linked_nodes, num_shards),
        floor,
        ceiling=(1 + slack) * total_bytes / num_shards,
    )
    for seed in count():
        with Scratch(nodes.sparkSession) as pass_scratch:
            pass_scratch.size_for(total_degree)
            proposals = pass_scratch.keep(
                _propose_moves(linked_nodes, adjacency, quotas, seed)
            )
            if proposals.isEmpty():
                break
            moves = pass_scratch.keep(
                _assign_move_groups(
                    _resolve_move_conflicts(proposals, adjacency, seed),
                    proposals,
                    total_bytes,
                    seed,
                )
            )
            admitted_groups = quotas.admit(_collect_best_move_groups(moves))
            log.info(
                "Sharding pass %d cuts %d links fewer",
                seed + 1,
                sum(group.gain for group in admitted_groups),
            )
            if not admitted_groups:
                break
            linked_nodes = scratch.replace(
                linked_nodes, _apply_moves(linked_nodes, moves, admitted_groups)
            )
    return linked_nodes.unionByName(
        _distribute_nodes(nodes.filter("degree IS NULL"), isolated_bytes, quotas.loads)
    )


def _shard_loads(nodes: DataFrame, num_shards: int) -> list[int]:
    loads = dict(nodes.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _double_array_literal(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{value}D' for value in values)})"


def _distribute_nodes(
    nodes: DataFrame, total_bytes: int, loads: Sequence[int]
) -> DataFrame:
    """Assign ``nodes``, totalling ``total_bytes``, in label-hash order to balance the ``loads``."""
    cumulative_loads = enumerate(accumulate(sorted(loads)), start=1)
    target_load = min(
        (total_bytes + load) / num_filled for num_filled, load in cumulative_loads
    )
    boundaries = list(accumulate(max(0, target_load - load) for load in loads))
    shard_expr = f"size(filter({_double_array_literal(boundaries)}, boundary -> boundary <= before + size / 2))"
    sort_keys = ["xxhash64(coalesce(label, doc_id), -1)", "doc_id"]
    with_offsets = total_before(nodes, "before", "size", sort_keys)
    return with_offsets.selectExpr(
        *nodes.columns, f"least({shard_expr}, {len(loads) - 1}) AS shard"
    )


def _propose_moves(
    linked_nodes: DataFrame, adjacency: DataFrame, quotas: ShardQuotas, seed: int
) -> DataFrame:
    """Propose a target shard (``wanted``) for each document that would ``gain`` neighbours there.

    A move that fits the quotas on its own is preferred to one flagged ``needs_exchange``.
    """
    neighbour_counts = (
        adjacency.join(
            linked_nodes.selectExpr("doc_id AS neighbour", "shard AS theirs"),
            "neighbour",
        )
        .groupBy("doc_id", "theirs")
        .count()
    )
    loads = _double_array_literal(quotas.loads)
    fits_quota = f"size <= least({quotas.ceiling}D - {loads}[theirs], {loads}[shard] - {quotas.floor}D)"
    candidate = f"struct(count, xxhash64(doc_id, theirs, {seed}) AS draw, theirs)"
    node_columns = ["doc_id", "size", "degree", "shard"]
    return (
        neighbour_counts.join(linked_nodes, "doc_id")
        .groupBy(*node_columns)
        .agg(
            *named_columns(
                best=f"max({candidate})",
                fitting=f"max({candidate}) FILTER (WHERE {fits_quota})",
                at_home="sum(IF(theirs = shard, count, 0))",
            )
        )
        .filter("best.count > at_home")
        .selectExpr(
            *node_columns,
            "(fitting.count > at_home) IS NOT TRUE AS needs_exchange",
            "IF(needs_exchange, best, fitting).theirs AS wanted",
            "IF(needs_exchange, best, fitting).count - at_home AS gain",
        )
    )


def _resolve_move_conflicts(
    proposals: DataFrame, adjacency: DataFrame, seed: int
) -> DataFrame:
    """Drop proposals so that no two neighbours move in the same pass.

    Priority goes to moves that need no exchange, then to nodes with a lower degree. Neighbours
    therefore never swap shards, and each move reduces the edge cut by exactly its gain.
    """
    rank = f"struct(needs_exchange, degree, xxhash64(doc_id, {seed}) AS draw, doc_id AS id)"
    min_neighbour_ranks = (
        adjacency.join(
            proposals.selectExpr("doc_id AS neighbour", f"{rank} AS theirs"),
            "neighbour",
        )
        .groupBy("doc_id")
        .agg(*named_columns(theirs="min(theirs)"))
    )
    return proposals.join(min_neighbour_ranks, "doc_id", "left").filter(
        f"(theirs < {rank}) IS NOT TRUE"
    )


def _assign_move_groups(
    moves: DataFrame, proposals: DataFrame, corpus_bytes: int, seed: int
) -> DataFrame:
    """Bucket moves into groups (``lot``) by source shard, target shard and gain per byte."""
    gain_bucket = "floor(log2(gain / size)) AS worth"
    group_keys = ["shard", "wanted", "worth"]
    num_groups_agg = named_columns(
        lots=f"ceil(sum(size) / {corpus_bytes * _MOVE_GROUP_FRACTION}D)"
    )
    group_counts = (
        proposals.selectExpr("*", gain_bucket).groupBy(*group_keys).agg(*num_groups_agg)
    )
    group_id = f"concat_ws(':', {', '.join(group_keys)}, pmod(xxhash64(doc_id, {seed}), lots)) AS lot"
    return look_up(
        moves.selectExpr("*", gain_bucket), group_counts, group_keys
    ).selectExpr("doc_id", "size", "gain", "shard", "wanted", group_id)


def _collect_best_move_groups(moves: DataFrame) -> list[Row]:
    move_groups = moves.groupBy("lot", "shard", "wanted").agg(
        *named_columns(bytes="sum(size)", gain="sum(gain)")
    )
    sort_keys = F.expr("bytes / gain"), F.xxhash64("lot"), "lot"
    return move_groups.orderBy(*sort_keys).limit(_MOVE_GROUPS_PER_PASS).collect()


def _apply_moves(
    linked_nodes: DataFrame, moves: DataFrame, move_groups: Sequence[Row]
) -> DataFrame:
    group_ids = F.split(F.lit(",".join(group.lot for group in move_groups)), ",")
    admitted_groups = linked_nodes.sparkSession.tvf.explode(group_ids).toDF("lot")
    admitted_moves = moves.join(F.broadcast(admitted_groups), "lot").select(
        "doc_id", "wanted"
    )
    return (
        linked_nodes.join(admitted_moves, "doc_id", "left")
        .withColumn("shard", F.coalesce("wanted", "shard"))
        .drop("wanted")
    )
