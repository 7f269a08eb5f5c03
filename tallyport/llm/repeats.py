"""Exact substring deduplication using an incremental suffix index.

A byte is removed if it lies in a window that also occurs earlier, either in a document with a
smaller id or at a lower offset in the same document. Windows are evaluated on the original input
and never cross document boundaries. The index returns candidate segments; this module determines
which of their windows are first occurrences.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.folders import Scratch
from tallyport.functions.expressions import named_columns
from tallyport.llm.arrays import rebatch_by_key
from tallyport.llm.suffix_arrays import RUN_SCHEMA, SuffixSampler
from tallyport.llm.suffix_index import SuffixIndex
from tallyport.llm.text import select_texts
from tallyport.operators.winners import greatest_per_key
from tallyport.session import checkpointed, configured

_RUN_COLUMNS = ["doc_id", "start", "windows"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_DOCUMENTS_PER_BUCKET = 30_000
_TYPICAL_DOCUMENT_BYTES = 2_000
_WINDOWS_PER_PIECE = 9
# Each step is materialized to a table, so its shuffle files can be cleaned up immediately.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def remove_repeated_spans(
    documents: DataFrame,
    sampler: SuffixSampler = SuffixSampler(),
    batches: int = 4,
    **options,
) -> DataFrame:
    """Index ``documents`` in batches by id range and apply ``remove_spans`` to their repeats.

    The result depends only on ``sampler.window``, not on the head length or ``batches``. Texts
    shorter than a window are unchanged. Rows are deduplicated by id, keeping one with the greatest
    text. ``options`` are passed to ``find_repeated_spans``.
    """
    spark = documents.sparkSession
    documents = _deduplicate_by_id(documents.filter("doc_id IS NOT NULL"))
    texts = select_texts(documents)
    quantiles = [i / batches for i in range(batches)]
    boundaries = sorted(
        set(map(int, texts.approxQuantile("doc_id", quantiles, 0.001)[1:]))
    )
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(
        max(_equivalent_document_count(texts) // _DOCUMENTS_PER_BUCKET, min_buckets),
        max_buckets,
    )
    with Scratch(spark) as scratch, configured(spark, _SPARK_CONF):
        index = SuffixIndex(
            spark, f"{scratch.path}/{scratch.fresh('index-')}", num_buckets, sampler
        )
        for low, high in pairwise([None, *boundaries, None]):
            batch = texts if low is None else texts.filter(f"doc_id > {low}")
            index.add(batch if high is None else batch.filter(f"doc_id <= {high}"))
        return remove_spans(documents, find_repeated_spans(index, texts, **options))


def find_repeated_spans(
    index: SuffixIndex, corpus: DataFrame, from_batch: int = 0, max_variants: int = 256
) -> DataFrame:
    """Return ``(doc_id, spans)``: the sorted, maximal byte ranges to remove, where there are any.

    ``corpus`` must contain all indexed documents. With ``from_batch``, only matches involving that
    batch or a later one are resolved, and the result is complete for documents in those batches.

    Identical segments are deduplicated by digest. Distinct segments that share a head are compared
    byte by byte in one task. A head with more than ``max_variants`` of them, such as a common
    line, is a hot key: its segments are split into short pieces, keyed on nearly a full window to
    reduce skew. For keys that are still hot, individual windows are grouped instead.
    """
    sampler, matches = index.sampling, index.matches()
    if from_batch:
        recent_matches = index.matches(slice(from_batch, None))
        recent_heads = recent_matches.select("head_hash").distinct()
        earlier_matches = index.matches(slice(from_batch)).join(
            recent_heads, "head_hash", "left_semi"
        )
        matches = recent_matches.unionByName(earlier_matches)
    with Scratch(corpus.sparkSession) as scratch, configured(
        corpus.sparkSession, _SPARK_CONF
    ):
        scratch.size_for(matches.count() + _equivalent_document_count(corpus))
        unresolved = matches.filter("head_hash IS NOT NULL")
        distinct_segments = scratch.keep(
            _first_occurrences(
                unresolved, "head_hash", *_DIGEST_COLUMNS, "windows", "lead"
            ).drop(*_DIGEST_COLUMNS)
        )
        shared_heads = scratch.keep(
            _count_variants(distinct_segments).filter("variants > 1")
        )
        segments = scratch.keep(
            _with_bytes(
                distinct_segments.join(shared_heads, "head_hash"),
                select_texts(corpus),
                sampler.window,
            )
        )
        within_limit = f"variants <= {max_variants}"
        over_limit = f"variants > {max_variants}"
        pieces = scratch.keep(_split_segments(segments.filter(over_limit), sampler))
        hot_keys = scratch.keep(_count_variants(pieces).filter(over_limit))
        comparable = segments.filter(within_limit).drop("variants")
        comparable = comparable.unionByName(
            pieces.join(hot_keys, "head_hash", "left_anti")
        )
        first_runs = (
            distinct_segments.join(shared_heads, "head_hash", "left_anti")
            .select(*_RUN_COLUMNS)
            .union(_first_windows_by_comparison(comparable, sampler))
            .union(
                _first_windows_by_digest(
                    pieces.join(hot_keys, "head_hash"), sampler.window
                )
            )
        )
        runs = matches.selectExpr(*_RUN_COLUMNS, "false AS is_first").union(
            first_runs.selectExpr("*", "true")
        )
        return checkpointed(
            runs.repartition("doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(
                lambda batches: _sweep_repeated_spans(batches, sampler.window),
                f"doc_id long, spans {_SPANS_TYPE}",
            )
        )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``documents`` with the removed ``spans`` and remaining ``kept_bytes``/``kept_text``.

    A span boundary can fall inside a multi-byte character. ``kept_text`` drops such partial
    characters so that it is valid UTF-8, and is null when the input text is null.
    """

    def concat_gaps(start: str, stop: str) -> str:
        substring_expr = f"string(substring(bytes, {start} + 1, {stop} - ({start})))"
        return f"concat_ws('', transform(gaps, gap -> {substring_expr}))"

    def align_to_char_boundary(offset: str, direction: int) -> str:
        candidates = [f"{offset} + {direction * step}" for step in range(4)]
        is_continuation = "substring(bytes, {} + 1, 1) BETWEEN X'80' AND X'BF'"
        return f"CASE {' '.join(f'WHEN NOT {is_continuation.format(pos)} THEN {pos}' for pos in candidates)} END"

    with_gaps = (
        documents.selectExpr("struct(*) AS row", "doc_id")
        .join(spans, "doc_id", "left")
        .selectExpr(
            "row",
            "binary(coalesce(row.text, '')) AS bytes",
            f"coalesce(spans, CAST(array() AS {_SPANS_TYPE})) AS spans",
        )
        .selectExpr(
            "*",
            """zip_with(array_prepend(spans.stop, 0), array_append(spans.start, length(bytes)),
                (first, stop) -> struct(first AS first, stop AS stop)) AS gaps""",
        )
    )
    valid_text_expr = concat_gaps(
        align_to_char_boundary("gap.first", 1), align_to_char_boundary("gap.stop", -1)
    )
    new_columns = {
        "spans": "spans",
        "kept_bytes": f"binary({concat_gaps('gap.first', 'gap.stop')})",
        "kept_text": f"IF(size(spans) = 0, row.text, {valid_text_expr})",
    }
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in new_columns
    ]
    return with_gaps.select(
        *[F.col("row")[name].alias(name) for name in passthrough_columns],
        *named_columns(**new_columns),
    )


def _equivalent_document_count(texts: DataFrame) -> int:
    """Return a document count for sizing partitions, scaled up when the texts are long."""
    num_rows, total_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    return max(num_rows, total_bytes // _TYPICAL_DOCUMENT_BYTES)


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per id. Ids are usually unique, so checking first avoids shuffling the texts."""
    if documents.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return documents
    rows = documents.selectExpr("struct(*) AS row")
    return checkpointed(
        greatest_per_key(rows, ["row.doc_id"], ["row.text"]).select("row.*")
    )


def _first_occurrences(runs: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest ``(doc_id, start)`` for each group of ``keys``."""
    return (
        runs.groupBy(*keys)
        .agg(*named_columns(first="min(struct(doc_id, start))"))
        .select(*keys, "first.*")
    )


def _count_variants(segments: DataFrame) -> DataFrame:
    return segments.groupBy("head_hash").agg(*named_columns(variants="count(*)"))


def _split_segments(segments: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Split segments into distinct pieces whose ``head_hash`` covers the bytes their windows share.

    Split points are at fixed offsets from the anchor, so equal windows fall into matching pieces.
    """
    width, window = _WINDOWS_PER_PIECE, sampler.window
    shared_bytes = f"substring(bytes, cut + {width}, {window - width + 1})"
    split_points = f"sequence(-pmod(-lead, {width}), windows - 1, {width})"
    pieces = (
        segments.selectExpr("*", f"explode({split_points}) AS cut")
        .selectExpr(
            "*", "greatest(cut, 0) AS skip", f"least(cut + {width}, windows) AS stop"
        )
        .selectExpr(
            f"xxhash64(lead - cut, {shared_bytes}) AS head_hash",
            "doc_id",
            "start + skip AS start",
            "stop - skip AS windows",
            "lead - skip AS lead",
            f"substring(bytes, skip + 1, stop - skip + {window - 1}) AS bytes",
        )
    )
    return _first_occurrences(pieces, "head_hash", "windows", "lead", "bytes")


def _with_bytes(segments: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add each segment's ``bytes``, grouping by document first so each text is joined only once."""
    segments_by_doc = segments.groupBy("doc_id").agg(
        *named_columns(
            segments="collect_list(struct(head_hash, variants, start, windows, lead))"
        )
    )
    segment_expr = f"struct(s AS s, substring(text, s.start + 1, s.windows + {window - 1}) AS bytes)"
    return (
        segments_by_doc.join(texts, "doc_id")
        .selectExpr("doc_id", "segments", "binary(text) AS text")
        .selectExpr(
            "doc_id",
            # Also referencing the text outside the lambda stops Spark from casting it per segment.
            f"inline(IF(length(text) > 0, transform(segments, s -> {segment_expr}), NULL))",
        )
        .select("doc_id", "s.*", "bytes")
    )


def _first_windows_by_comparison(
    segments: DataFrame, sampler: SuffixSampler
) -> DataFrame:
    """Find first-occurrence windows by comparing all segments that share a head in one task."""
    return (
        segments.repartition("head_hash")
        .sortWithinPartitions("head_hash")
        .mapInArrow(
            lambda batches: map(
                sampler.first_windows, rebatch_by_key(batches, "head_hash")
            ),
            RUN_SCHEMA,
        )
    )


def _first_windows_by_digest(segments: DataFrame, window: int) -> DataFrame:
    """Find first-occurrence windows by grouping individual windows on a 128-bit digest."""
    windows = segments.selectExpr(
        "*", "explode(sequence(0, windows - 1)) AS step"
    ).selectExpr(
        "head_hash",
        f"unhex(left(sha2(substring(bytes, step + 1, {window}), 256), 32)) AS window_hash",
        "doc_id",
        "start + step AS start",
    )
    return _first_occurrences(windows, "head_hash", "window_hash").selectExpr(
        "doc_id", "start", "1"
    )


def _sweep_repeated_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge each document's repeated windows into spans using a sweep line.

    A window is a repeat if it is covered by a match but not by a first-occurrence run.
    """
    for batch in rebatch_by_key(batches, "doc_id"):
        ids, starts, window_counts, is_first = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        doc_ids, doc_indices = np.unique(ids, return_inverse=True)
        # Pack the document index into the high bits so that one sweep covers the whole batch.
        run_starts = (doc_indices << 32) + starts
        points, point_indices = np.unique(
            np.concatenate([run_starts, run_starts + window_counts]),
            return_inverse=True,
        )
        # A single first-occurrence run must outweigh all overlapping matches.
        weights = np.where(is_first, -len(batch), 1)
        repeated = np.flatnonzero(
            np.bincount(point_indices, np.append(weights, -weights)).cumsum() > 0
        )
        if not len(repeated):
            continue
        span_starts = points[repeated]
        span_stops = points[repeated + 1] + window - 1
        has_gap = span_starts[1:] > span_stops[:-1]
        span_starts = span_starts[np.append(True, has_gap)]
        span_stops = span_stops[np.append(has_gap, True)]
        doc_indices, list_offsets = np.unique(span_starts >> 32, return_index=True)
        span_fields = [span_starts.astype(np.int32), span_stops.astype(np.int32)]
        spans = pa.ListArray.from_arrays(
            np.append(list_offsets, len(span_starts)),
            pa.StructArray.from_arrays(span_fields, ["start", "stop"]),
        )
        yield pa.record_batch({"doc_id": doc_ids[doc_indices], "spans": spans})
