"""Approximate nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each vector's binary code is split into ``m`` substrings of about log2(rows) bits, each indexed in
its own hash table. By the pigeonhole principle, increasing the Hamming radius from ``r - 1`` to
``r`` takes one more probe: of table ``r mod m``, with ``r div m`` bits flipped.

Postings are written once, bucketed by table and substring prefix, and never shuffled again. Each
query's probes are joined only to the buckets they target, and its radius grows until a missed
neighbour is unlikely. Float vectors are joined in last, to rerank the nearest codes.

Identical vectors share postings and probes. Skewed buckets are split into segments (``piece``),
and each segment is probed in blocks, which bounds the postings and probes held by a task.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.folders import Scratch
from tallyport.functions.expressions import sql_literals, named_columns
from tallyport.llm.arrays import bounded_slices, bit_flip_masks, concat_ranges
from tallyport.llm.binary_codes import Coder, hamming_distance
from tallyport.llm.text import get_utf8_buffers
from tallyport.operators.frames import empty_table, union_by_name
from tallyport.operators.winners import greatest_per_key
from tallyport.session import checkpointed

_PROBES_PER_BLOCK = 2048
_CODE_BATCH_SIZE = 1 << 17
_SEGMENTS_PER_FILE = 128
_HIT_SCHEMA = "query bigint, point bigint, hamming int"
_NEIGHBOUR_SCHEMA = (
    "query_id bigint, rank int, vec_id bigint, score double, hamming int"
)


@dataclass(frozen=True)
class IndexLayout:
    """Sizing parameters for a hash index.

    The low ``bucket_bits`` of a substring are looked up within a task, so a bucket holds about
    ``2 ** bucket_bits`` postings; buckets over twice that size are split into segments. The coder
    is trained and calibrated on the driver, using at most ``sample_rows`` distinct vectors.
    """

    tables: int = 32
    bucket_bits: int = 13
    sample_rows: int = 10_000


def find_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, ``rank``,
    ``vec_id``, ``score`` and ``hamming``. A query's candidates are all vectors of the same
    dimension, excluding its own id; if there are fewer than ``k``, all are returned. ``score`` is
    the exact Euclidean distance, with ties broken by the smaller id. ``recall`` is the target
    fraction of true neighbours to find.

    Rows are dropped if the id or vector is null, or the vector is all zeros or contains a null or
    non-finite value. Duplicate ids are resolved by keeping the greatest vector.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            "Ask for at least one neighbour, and for a recall above 0 and up to 1"
        )
    spark = embeddings.sparkSession
    results = [empty_table(spark, _NEIGHBOUR_SCHEMA)]
    with Scratch(spark) as scratch:
        corpus_df, query_df = (
            scratch.keep(prepare_embeddings(df)) for df in (embeddings, queries)
        )
        for (dim,) in query_df.selectExpr("size(embedding)").distinct().collect():
            dim_filter = f"size(embedding) = {dim}"
            if index := build_index(corpus_df.filter(dim_filter), scratch, layout):
                results.append(index.search(query_df.filter(dim_filter), k, recall))
        return checkpointed(union_by_name(*results))


def prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate by ``vec_id`` and add the vector's hash as ``point``.

    Scores are computed from each row's own vector, so a hash collision only adds a candidate.
    """
    valid_df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )
    deduplicated = greatest_per_key(valid_df, ["vec_id"], ["embedding"])
    return deduplicated.selectExpr("*", "xxhash64(embedding) AS point")


@dataclass(frozen=True)
class HashIndex:
    """A multi-index hash over ``rows``, valid only while its ``scratch`` directory exists.

    ``pieces`` holds the posting segments, and ``crowded`` lists the skewed buckets that span
    several segments. ``comparisons`` counts the postings compared with probes so far, which
    measures how well a search prunes.
    """

    scratch: Scratch
    rows: DataFrame
    pieces: DataFrame
    crowded: DataFrame
    coder: Coder
    sample: np.ndarray
    points: int
    low_bits: int
    comparisons: Accumulator

    def search(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """Return the nearest neighbours of ``queries``, as described in ``find_neighbours``.

        The queries must come from ``prepare_embeddings`` and match the indexed dimension.
        """
        tables = self.coder.tables
        bits = self.coder.bits
        min_hits = min(k + 1, self.points)
        rerank_limits, radii = self.coder.limits(self.sample, k, recall)
        initial_radius = bits if min_hits == self.points else 2 * tables - 1
        pending = self.scratch.keep(self._started(queries, initial_radius))
        hits = self.scratch.keep(empty_table(queries.sparkSession, _HIT_SCHEMA))
        while not pending.isEmpty():
            merged_hits = hits.union(
                self._probed(pending, min_hits, rerank_limits)
            ).distinct()
            hits = self.scratch.replace(hits, merged_hits)
            bounds = _bounds(hits, min_hits)
            widened = (
                pending.drop("bound")
                .join(bounds, "query", "left")
                .fillna({"bound": bits})
            )
            next_radius = (
                f"least(array({sql_literals(radii)})[bound], radius + {tables})"
            )
            widened = widened.withColumns(
                {"done": F.col("radius"), "radius": F.expr(next_radius)}
            )
            pending = self.scratch.replace(pending, widened.filter("radius > done"))
        candidates = hits.join(_bounds(hits, min_hits), "query", "left").filter(
            f"hamming <= array({sql_literals(rerank_limits)})[coalesce(bound, {bits})]"
        )
        return self._reranked(candidates, queries, k)

    def within_radius(self, queries: DataFrame, radius: int) -> DataFrame:
        """Return exactly the ``query`` and ``point`` pairs within Hamming distance ``radius``."""
        max_distances = np.full(self.coder.bits + 1, radius)
        return self._probed(self._started(queries, radius), 1, max_distances).distinct()

    def _started(self, queries: DataFrame, radius: int) -> DataFrame:
        """Encode the queries and initialise their search state.

        ``done`` is the radius probed so far, and ``bound`` is a Hamming distance known to contain
        enough codes.
        """
        return _encode_vectors(queries, self.coder).selectExpr(
            "point AS query",
            "code",
            "substrings",
            "-1 AS done",
            f"{radius} AS radius",
            f"{self.coder.bits} AS bound",
        )

    def _probed(
        self, pending: DataFrame, min_hits: int, max_distances: np.ndarray
    ) -> DataFrame:
        """Probe radii ``done + 1`` to ``radius`` and return hits within ``max_distances[bound]``."""
        tables = self.coder.tables
        low_bits = self.low_bits
        comparisons = self.comparisons
        max_flips = (pending.agg(F.max("radius")).first()[0] or 0) // tables
        masks = f"array({sql_literals(bit_flip_masks(self.coder.width - low_bits, max_flips))})"
        flips = f"int(step div {tables}) - bit_count(mask)"
        probes = (
            pending.selectExpr("*", "explode(sequence(done + 1, radius)) AS step")
            .selectExpr("*", f"step % {tables} AS number", f"explode({masks}) AS mask")
            .filter(f"{flips} BETWEEN 0 AND {low_bits}")
            .selectExpr(
                "*",
                f"substrings[number] ^ shiftleft(bigint(mask), {low_bits}) AS value",
            )
        )
        row_number = "row_number() OVER (PARTITION BY piece ORDER BY query)"
        blocks = (
            _assign_buckets(probes, self.crowded, low_bits)
            .selectExpr(
                "explode(sequence(bucket, bucket + pieces - 1)) AS piece",
                "query",
                f"struct(query, low, {flips} AS flips, bound, code) AS probe",
            )
            .repartition(
                _choose_file_count(pending, self.points * tables, low_bits), "piece"
            )
            .selectExpr("*", f"{row_number} div {_PROBES_PER_BLOCK} AS block")
            .groupBy("piece", "block")
            .agg(*named_columns(probes="collect_list(probe)"))
        )

        def probe_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, *postings in zip(*batch.columns):
                    segment = _BucketSegment(
                        *(packed.as_buffer() for packed in postings), low_bits
                    )
                    for num_compared, hits in segment.meet(
                        block.values, min_hits, max_distances
                    ):
                        comparisons.add(num_compared)
                        yield hits

        joined = blocks.join(self.pieces.hint("merge"), "piece")
        return joined.select("probes", "lows", "points", "codes").mapInArrow(
            probe_segments, _HIT_SCHEMA
        )

    def _reranked(self, hits: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Rerank the hits by exact Euclidean distance and return the top ``k`` per query.

        Ties are broken by the smaller id, so only the first ``k + 1`` copies of a vector can rank.
        """
        copy_number = (
            "row_number() OVER (PARTITION BY point, embedding ORDER BY vec_id)"
        )
        candidates = self.rows.selectExpr("*", f"{copy_number} AS copy").filter(
            f"copy <= {k + 1}"
        )
        query_df = queries.selectExpr(
            "point AS query", "vec_id AS query_id", "embedding AS wanted"
        )
        differences = "zip_with(embedding, wanted, (x, y) -> double(x) - double(y))"
        score = f"sqrt(aggregate({differences}, 0D, (total, x) -> total + x * x))"
        rank = "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)"
        return (
            hits.join(candidates, "point")
            .join(query_df, "query")
            .filter("vec_id <> query_id")
            .selectExpr("query_id", "vec_id", f"{score} AS score", "hamming")
            .selectExpr("query_id", f"{rank} AS rank", "vec_id", "score", "hamming")
            .filter(f"rank <= {k}")
        )


def build_index(
    df: DataFrame, scratch: Scratch, layout: IndexLayout = IndexLayout()
) -> HashIndex | None:
    """Build an index over ``df``, or return None if it is empty.

    The rows must come from ``prepare_embeddings`` and all have the same dimension.
    """
    deduplicated = greatest_per_key(df, ["point"], ["vec_id"])
    num_points = df.select("point").distinct().count()
    if not num_points:
        return None
    sample = _to_matrix(
        deduplicated.orderBy("point").limit(layout.sample_rows).toArrow()["embedding"]
    )
    coder = Coder.learn(
        sample, layout.tables, width=min(max(round(log2(num_points)), 8), 32)
    )
    low_bits = min(layout.bucket_bits, coder.width, 16)

    postings = scratch.keep(_encode_vectors(df, coder)).selectExpr(
        "point", "code", "posexplode(substrings) AS (number, value)"
    )
    by_bucket = postings.groupBy(*named_columns(bucket=_bucket_id_expr(low_bits)))
    skewed_buckets = scratch.keep(
        by_bucket.agg(
            *named_columns(pieces=f"ceil(count(*) / {2 << low_bits})")
        ).filter("pieces > 1")
    )
    num_files = _choose_file_count(df, num_points * layout.tables, low_bits)
    packed = (
        _assign_buckets(postings, skewed_buckets, low_bits)
        .selectExpr("bucket + pmod(point, pieces) AS piece", "low", "point", "code")
        .repartition(num_files, "piece")
        .groupBy("piece")
        .applyInArrow(
            _BucketSegment.pack,
            "piece bigint, lows binary, points binary, codes binary",
        )
    )
    segments = scratch.keep_bucketed(packed, num_files, "piece")
    comparisons = df.sparkSession.sparkContext.accumulator(0)
    return HashIndex(
        scratch,
        df,
        segments,
        skewed_buckets,
        coder,
        sample,
        num_points,
        low_bits,
        comparisons,
    )


class _BucketSegment:
    """The postings in one segment of a bucket, indexed by the low bits of their substring."""

    def __init__(
        self, lows: pa.Buffer, points: pa.Buffer, codes: pa.Buffer, low_bits: int
    ):
        self._points = np.frombuffer(points, np.int64)
        self._codes = np.frombuffer(codes, np.uint64).reshape(len(self._points), -1)
        self._sizes = np.bincount(
            np.frombuffer(lows, np.uint16), minlength=1 << low_bits
        )
        self._starts = np.cumsum(self._sizes) - self._sizes

    @staticmethod
    def pack(postings: pa.Table) -> pa.Table:
        ordered = postings.sort_by("low")
        packed = {
            "lows": ordered["low"].to_numpy().astype(np.uint16),
            "points": ordered["point"].to_numpy(),
            "codes": get_utf8_buffers(ordered["code"].combine_chunks())[0],
        }
        blobs = {name: [values.tobytes()] for name, values in packed.items()}
        return pa.table({"piece": postings["piece"][:1], **blobs})

    def meet(
        self, probes: pa.StructArray, min_hits: int, max_distances: np.ndarray
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Look up ``probes`` in bounded batches, yielding each batch's comparison count and hits."""
        *numeric_columns, packed_codes = probes.flatten()
        queries, lows, flips, bounds = (
            column.to_numpy().copy() for column in numeric_columns
        )
        codes = (
            get_utf8_buffers(packed_codes)[0].view(np.uint64).reshape(len(probes), -1)
        )
        popcounts = np.bitwise_count(np.arange(len(self._sizes)))
        for num_flips in np.unique(flips):
            probe_group = np.flatnonzero(flips == num_flips)
            keys = lows[probe_group, None] ^ np.flatnonzero(popcounts == num_flips)
            sizes = self._sizes[keys]
            for batch in bounded_slices(sizes.sum(axis=1), _CODE_BATCH_SIZE):
                rows = concat_ranges(
                    self._starts[keys[batch]].ravel(), sizes[batch].ravel()
                )
                probe_ids = np.repeat(probe_group[batch], sizes[batch].sum(axis=1))
                distances = hamming_distance(
                    self._codes.take(rows, axis=0), codes.take(probe_ids, axis=0)
                )
                selected = _prune_candidates(
                    probe_ids, distances, bounds, min_hits, max_distances
                )
                hits = (
                    queries[probe_ids[selected]],
                    self._points[rows[selected]],
                    distances[selected],
                )
                yield len(rows), pa.record_batch(
                    list(hits), ["query", "point", "hamming"]
                )


def _prune_candidates(
    probe_ids: np.ndarray,
    distances: np.ndarray,
    bounds: np.ndarray,
    min_hits: int,
    max_distances: np.ndarray,
) -> np.ndarray:
    """Tighten ``bounds`` in place and return indices of candidates within ``max_distances[bound]``."""
    selected = np.flatnonzero(distances <= max_distances[bounds[probe_ids]])
    selected = selected[np.lexsort((distances[selected], probe_ids[selected]))]
    ranks = np.arange(len(selected)) - np.searchsorted(
        probe_ids[selected], probe_ids[selected]
    )
    kth_nearest = selected[ranks == min_hits - 1]
    np.minimum.at(bounds, probe_ids[kth_nearest], distances[kth_nearest])
    return selected[distances[selected] <= max_distances[bounds[probe_ids[selected]]]]


def _bounds(hits: DataFrame, min_hits: int) -> DataFrame:
    """Return the ``min_hits``-th smallest Hamming distance for each query with that many hits."""
    rank = "row_number() OVER (PARTITION BY query ORDER BY hamming)"
    ranked = hits.selectExpr("query", "hamming AS bound", f"{rank} AS place")
    return ranked.filter(f"place = {min_hits}").drop("place")


def _bucket_id_expr(low_bits: int) -> str:
    """Return the SQL expression for the bucket id of ``value`` in table ``number``.

    This is also the id of the bucket's first segment; further segments are numbered consecutively.
    """
    return (
        f"shiftleft(shiftleft(bigint(number), 32) + shiftright(value, {low_bits}), 24)"
    )


def _assign_buckets(
    df: DataFrame, skewed_buckets: DataFrame, low_bits: int
) -> DataFrame:
    low_expr = f"int(value & {(1 << low_bits) - 1})"
    bucketed = df.select(
        "*", *named_columns(bucket=_bucket_id_expr(low_bits), low=low_expr)
    )
    return bucketed.join(skewed_buckets, "bucket", "left").fillna({"pieces": 1})


def _choose_file_count(df: DataFrame, num_postings: int, low_bits: int) -> int:
    """Use one file per shuffle partition, capped at the segment count, or more to keep files small."""
    num_segments = (num_postings >> low_bits) + 1
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(shuffle_partitions, num_segments), num_segments // _SEGMENTS_PER_FILE
    )


def _encode_vectors(df: DataFrame, coder: Coder) -> DataFrame:
    """Compute the binary ``code`` and ``substrings`` of each distinct vector."""

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, values = coder.encode(_to_matrix(batch["embedding"]))
        codes = pa.array([code.tobytes() for code in words], pa.binary())
        offsets = np.arange(len(batch) + 1) * coder.tables
        substrings = pa.ListArray.from_arrays(offsets, values.ravel())
        return pa.record_batch(
            {"point": batch["point"], "code": codes, "substrings": substrings}
        )

    deduplicated = df.select("point", "embedding").distinct()
    schema = "point bigint, code binary, substrings array<bigint>"
    return deduplicated.mapInArrow(lambda batches: map(encode, batches), schema)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), float).reshape(len(vectors), -1)
