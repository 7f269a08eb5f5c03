"""Hard negative mining: find rows with a different label that score nearly as high as a positive.

The search is exact and uses a distributed cover tree. The top level is a bounded number of *cells*,
each with a centre and a covering radius. Each cell is hash-partitioned by id into shards of bounded
size, so duplicate vectors do not cause skew, and each shard has its own tree. An anchor is routed
only to the cells that could contain a score within one of its score windows. A task loads one tree
at a time and streams the anchors through it, so any number of anchors can be handled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.folders import Scratch
from tallyport.functions.expressions import sql_literals, named_columns
from tallyport.llm.arrays import concat_ranges, run_start_mask
from tallyport.llm.cover_tree import (
    CoverTree,
    cosines_to_angles,
    build_tree,
    select_centres,
    project_to_sphere,
    inner_product_bounds,
)
from tallyport.operators.winners import greatest_per_key
from tallyport.session import checkpointed

# Exceeds the magnitude of any score, so using it as an endpoint makes a window unbounded.
SCORE_BOUND = 1 << 62
_MAX_CELLS = 1024
_MIN_SHARD_ROWS = 1024
_PROBE_BATCH_SIZE = 256
_NODE_SCHEMA = (
    "shard int, node int, vec_id long, label string, vector array<long>,"
    " children int, radius double"
)
_HIT_SCHEMA = "anchor_id long, window int, vec_id long, score long"


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: str = "true",
    positives: int = 5,
    negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    steps: int = 256,
    **index_options: int,
) -> DataFrame:
    """Mine training triples from ``embeddings(vec_id, embedding, label)``, with both scores.

    Components are floored to multiples of ``1 / steps`` and scores are integer inner products, so
    results are reproducible across machines. Rows are ranked by descending score, then ascending
    id. ``anchors`` is a SQL predicate on ``vec_id`` and ``label``. An anchor's positives are the
    top-ranked other rows with the same label. For each positive, the negatives are the top-ranked
    rows with a different label whose score is within ``window_percent`` of the positive's
    (inclusive), with ``rank`` starting at 1. A score below zero has an empty window.
    ``index_options`` are passed to ``build_forest`` and do not affect the results.

    Rows are dropped if their id, label or vector is null, or a component is null or not finite.
    Duplicate ids are resolved by keeping the greatest vector, then label. Shorter vectors,
    including empty ones, are zero-padded. Vectors too large for 64-bit scores raise an error.
    """
    if min(positives, negatives) < 1:
        raise ValueError("Ask for at least one positive and one negative")
    low, high = (
        f"CAST(score AS DECIMAL(19)) * {percent} * 0.01" for percent in window_percent
    )
    window_expr = f"struct(bigint(ceil({low})) AS low, bigint(floor({high})) AS high, vec_id, score)"
    with Scratch(embeddings.sparkSession) as scratch:
        forest = build_forest(
            scratch.keep(quantise_embeddings(embeddings, steps)),
            scratch,
            **index_options,
        )
        anchors_df = forest.nodes.filter(anchors).select(
            "vec_id", "label", "vector", "shard"
        )
        windows = scratch.keep(
            _find_positives(forest, anchors_df, positives)
            .selectExpr("anchor_id", f"{window_expr} AS window")
            .filter("window.low <= window.high")
            .groupBy("anchor_id")
            .agg(*named_columns(windows="sort_array(collect_list(window))"))
        )
        probes = anchors_df.join(
            windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id"
        )
        negatives_df = forest.search(forest.routed(probes), negatives, same_label=False)
        return checkpointed(
            negatives_df.join(windows, "anchor_id").selectExpr(
                "anchor_id",
                "windows[window].vec_id AS positive_id",
                "rank",
                "vec_id AS negative_id",
                "windows[window].score AS positive_score",
                "score AS negative_score",
            )
        )


def quantise_embeddings(embeddings: DataFrame, steps: int) -> DataFrame:
    """Return one valid row per ``vec_id``, with a string ``label`` and an integer ``vector``."""
    valid_df = embeddings.filter(
        """vec_id IS NOT NULL AND label IS NOT NULL
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        f"transform(embedding, x -> floor({steps} * double(x))) AS vector",
    )
    return greatest_per_key(valid_df, ["vec_id"], ["vector", "label"]).selectExpr(
        "vec_id", "string(label) AS label", "vector"
    )


@dataclass(frozen=True)
class CoarseCells:
    """The top level of the tree: each cell's centre, covering radius and number of shards."""

    norm: float
    centres: np.ndarray
    radii: np.ndarray
    shards: np.ndarray

    @property
    def width(self) -> int:
        return self.centres.shape[1] - 1

    def reached(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        """Append the ``cells`` that could contain a score in any of each probe's windows."""
        queries = _to_padded_matrix(probes["vector"], self.width).astype(float)
        query_norms = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1)
        centre_angles = cosines_to_angles(
            queries @ self.centres[:, :-1].T / query_norms
        )
        min_scores, max_scores = inner_product_bounds(
            centre_angles, self.radii, query_norms * self.norm
        )
        probe_indices, lows, highs = _flatten_windows(probes)
        window_indices, cell_indices = np.nonzero(
            (max_scores[probe_indices] >= lows[:, None])
            & (min_scores[probe_indices] <= highs[:, None])
        )
        candidate_mask = np.zeros(min_scores.shape, bool)
        candidate_mask[probe_indices[window_indices], cell_indices] = True
        offsets = np.append(0, np.cumsum(candidate_mask.sum(axis=1)))
        cell_lists = pa.ListArray.from_arrays(
            offsets, np.nonzero(candidate_mask)[1].astype(np.int32)
        )
        return probes.append_column("cells", cell_lists)


@dataclass(frozen=True)
class CoverForest:
    """A sharded cover tree index: the top-level ``cells`` and the ``nodes``, one row per vector.

    A *probe* is a query row with a ``vec_id``, ``label``, ``vector`` and ``windows``, an array of
    score ranges from ``low`` to ``high``.
    """

    nodes: DataFrame
    cells: CoarseCells

    def routed(self, probes: DataFrame) -> DataFrame:
        """Explode each probe into one row per ``shard`` that must be searched."""
        cells = self.cells
        first_shard, num_shards = _shard_range(cells)
        probes = probes.select("vec_id", "label", "vector", "windows")
        schema = probes.selectExpr("*", "CAST(NULL AS ARRAY<INT>) AS cells").schema
        return (
            probes.mapInArrow(
                lambda batches: map(cells.reached, _split_probe_batches(batches)),
                schema,
            )
            .selectExpr("* EXCEPT (cells)", "explode(cells) AS cell")
            .selectExpr(
                "* EXCEPT (cell)",
                f"explode(sequence({first_shard}, {first_shard} + {num_shards} - 1)) AS shard",
            )
        )

    def search(self, probes: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows per ``window`` from each probe's shards, excluding the probe."""
        cells = self.cells
        rank_expr = "row_number() OVER (PARTITION BY anchor_id, window ORDER BY score DESC, vec_id)"
        return (
            _partition_by_shard(
                self.nodes.unionByName(probes, allowMissingColumns=True), cells
            )
            .sortWithinPartitions("shard", F.asc_nulls_last("node"))
            .mapInArrow(
                lambda batches: _search_shards(batches, cells, k, same_label),
                _HIT_SCHEMA,
            )
            .selectExpr("*", f"{rank_expr} AS rank")
            .filter(f"rank <= {k}")
        )


def build_forest(
    rows: DataFrame,
    scratch: Scratch,
    shard_rows: int = 16_384,
    sample_rows: int = 10_000,
) -> CoverForest:
    """Index the output of ``quantise_embeddings`` in shards of up to roughly ``shard_rows`` rows.

    Cell centres are selected on the driver from at most ``sample_rows`` vectors. Radii are computed
    over all rows, so the sample affects only how much a search can prune.
    """
    squared_norm_expr = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    num_rows, width, max_norm = rows.selectExpr(
        "count(*)",
        "coalesce(max(size(vector)), 0)",
        f"sqrt(greatest(max({squared_norm_expr}), 1))",
    ).first()
    if max_norm**2 >= SCORE_BOUND:
        raise ValueError(
            "Scores of these vectors exceed 64 bits; quantise them in fewer steps"
        )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_rows = min(shard_rows, max(num_rows // num_partitions, _MIN_SHARD_ROWS))
    sample = (
        rows.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(sample_rows)
        .toArrow()["vector"]
    )
    points = project_to_sphere(
        _to_padded_matrix(sample, width) if num_rows else np.zeros((1, width)), max_norm
    )
    centres = points[
        select_centres(points, 1e-3, min(num_rows // shard_rows + 1, _MAX_CELLS))[0]
    ]

    def assign_nearest_cell(batch: pa.RecordBatch) -> pa.RecordBatch:
        cosines = (
            project_to_sphere(_to_padded_matrix(batch["vector"], width), max_norm)
            @ centres.T
        )
        batch = batch.append_column(
            "cell", pa.array(cosines.argmax(axis=1), pa.int32())
        )
        return batch.append_column(
            "angle", pa.array(cosines_to_angles(cosines.max(axis=1)))
        )

    schema = "vec_id long, label string, vector array<long>, cell int, angle double"
    assigned_df = scratch.keep(
        rows.mapInArrow(lambda batches: map(assign_nearest_cell, batches), schema)
    )
    radii = np.zeros(len(centres))
    shard_counts = np.ones(len(centres), int)
    for cell, radius, count in (
        assigned_df.groupBy("cell").agg(F.max("angle"), F.count("*")).collect()
    ):
        radii[cell], shard_counts[cell] = radius, ceil(count / shard_rows)
    cells = CoarseCells(max_norm, centres, radii, shard_counts)
    first_shard, count = _shard_range(cells)
    sharded_df = assigned_df.selectExpr(
        f"int({first_shard} + pmod(xxhash64(vec_id), {count})) AS shard",
        "vec_id",
        "label",
        "vector",
    )
    sorted_df = _partition_by_shard(sharded_df, cells).sortWithinPartitions(
        "shard", "vec_id"
    )
    return CoverForest(
        scratch.keep(
            sorted_df.mapInArrow(
                lambda batches: _build_shard_trees(batches, cells), _NODE_SCHEMA
            )
        ),
        cells,
    )


def _find_positives(forest: CoverForest, anchors: DataFrame, k: int) -> DataFrame:
    """Find each anchor's top ``k`` positives, pruning cells by the k-th score in its own shard."""

    def min_score_window(low: str) -> str:
        return f"array(struct({low} AS low, {SCORE_BOUND} AS high)) AS windows"

    local_hits = forest.search(
        anchors.selectExpr("*", min_score_window(f"-{SCORE_BOUND}")), k, same_label=True
    )
    lower_bounds = local_hits.filter(f"rank = {k}").selectExpr(
        "anchor_id AS vec_id", "score"
    )
    probes = anchors.join(lower_bounds, "vec_id", "left").selectExpr(
        "*", min_score_window(f"coalesce(score, -{SCORE_BOUND})")
    )
    return forest.search(forest.routed(probes), k, same_label=True)


def _shard_range(cells: CoarseCells) -> tuple[str, str]:
    """Return SQL expressions for the first shard id and the shard count of each row's ``cell``."""
    first_shards = np.cumsum(cells.shards) - cells.shards
    return (
        f"array({sql_literals(first_shards)})[cell]",
        f"array({sql_literals(cells.shards)})[cell]",
    )


def _partition_by_shard(rows: DataFrame, cells: CoarseCells) -> DataFrame:
    """Use one partition per shard. Shards are slow for their size, so none are coalesced."""
    return rows.repartitionById(int(cells.shards.sum()), "shard")


def _build_shard_trees(
    batches: Iterable[pa.RecordBatch], cells: CoarseCells
) -> Iterator[pa.RecordBatch]:
    for shard_batches in _group_by_shard(batches):
        rows = pa.concat_batches(list(shard_batches))
        order, children, radii = build_tree(
            project_to_sphere(
                _to_padded_matrix(rows["vector"], cells.width), cells.norm
            )
        )
        yield (
            rows.take(order)
            .add_column(1, "node", pa.array(np.arange(len(rows)), pa.int32()))
            .append_column("children", pa.array(children, pa.int32()))
            .append_column("radius", pa.array(radii))
        )


def _search_shards(
    batches: Iterable[pa.RecordBatch], cells: CoarseCells, k: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    """Search each shard's tree. Its nodes must precede its probes, which have a null ``node``."""
    for shard_batches in _group_by_shard(batches):
        node_batches, tree = [], None
        for batch in shard_batches:
            num_nodes = len(batch) - batch["node"].null_count
            node_batches += [batch[:num_nodes]] if num_nodes else []
            for probes in _split_probe_batches([batch[num_nodes:]]):
                tree = tree or _ShardTree(pa.concat_batches(node_batches), cells)
                yield tree.answer(probes, k, same_label)


class _ShardTree:
    """One shard's cover tree and the labels of its nodes."""

    def __init__(self, nodes: pa.RecordBatch, cells: CoarseCells):
        ids, children, radii = (
            nodes[name].to_numpy() for name in ("vec_id", "children", "radius")
        )
        self._width = cells.width
        self._labels = nodes["label"].dictionary_encode()
        vectors = _to_padded_matrix(nodes["vector"], cells.width)
        self._tree = CoverTree(ids, vectors, children, radii, cells.norm)

    def answer(
        self, probes: pa.RecordBatch, k: int, same_label: bool
    ) -> pa.RecordBatch:
        node_labels = self._labels.indices.to_numpy()
        ids = self._tree.ids
        probe_labels = (
            pc.index_in(probes["label"], self._labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        probe_indices, lows, highs = _flatten_windows(probes)
        window_ranges = pairwise(
            np.searchsorted(probe_indices, np.arange(len(probes) + 1))
        )
        anchor_ids = probes["vec_id"].to_numpy()
        queries = _to_padded_matrix(probes["vector"], self._width)
        hits = []
        for anchor_id, label, query, (start, stop) in zip(
            anchor_ids, probe_labels, queries, window_ranges
        ):

            def is_eligible(nodes: np.ndarray) -> np.ndarray:
                return ((node_labels[nodes] == label) == same_label) & (
                    ids[nodes] != anchor_id
                )

            top_k = self._tree.best_in_windows(
                query, lows[start:stop], highs[start:stop], k, is_eligible
            )
            hits.append(
                (
                    np.full(len(top_k[0]), anchor_id),
                    top_k[0].astype(np.int32),
                    *top_k[1:],
                )
            )
        columns = list(map(np.concatenate, zip(*hits)))
        return pa.record_batch(columns, ["anchor_id", "window", "vec_id", "score"])


def _group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split batches sorted by ``shard`` into one iterator of batch slices per shard."""
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(batch["shard"].to_numpy())), len(batch)]
        )
    )
    return (
        group for _, group in groupby(slices, lambda batch: batch["shard"][0].as_py())
    )


def _split_probe_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PROBE_BATCH_SIZE):
            yield batch[start : start + _PROBE_BATCH_SIZE]


def _flatten_windows(
    probes: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probe index, lower bound and upper bound of every window as flat arrays."""
    windows = probes["windows"].flatten()
    probe_indices = np.repeat(np.arange(len(probes)), probes["windows"].value_lengths())
    return (
        probe_indices,
        windows.field("low").to_numpy(),
        windows.field("high").to_numpy(),
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack ``vectors`` as matrix rows, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix.ravel()[concat_ranges(np.arange(len(vectors)) * width, lengths)] = (
        pc.list_flatten(vectors)
    )
    return matrix
