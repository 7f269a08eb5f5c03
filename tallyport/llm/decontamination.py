"""Detect benchmark contamination in training documents and drop the contaminated documents.

Each corpus partition is split locally into shards of a few megabytes, and a suffix array is built
per shard. Every suffix of every benchmark item is binary-searched in every shard, which gives the
longest exact matches and their positions. Texts are never shuffled or grouped by phrase, so even a
passage shared by a third of all documents causes no data skew.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyport.folders import Scratch
from tallyport.functions.expressions import named_columns
from tallyport.llm.text import chunk_batches, select_texts
from tallyport.llm.word_suffixes import SuffixArray, Words
from tallyport.session import checkpointed

_MATCHES_TYPE = """array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint,
    start_byte: bigint, stop_byte: bigint>>"""
_COVERED_WORDS = """aggregate(matches, struct(0L AS words, 0L AS reach), (seen, match) -> struct(
    seen.words + greatest(match.start + match.length - greatest(match.start, seen.reach), 0)
        AS words,
    greatest(match.start + match.length, seen.reach) AS reach), seen -> seen.words)"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each document's ``n_words``, ``matches``, matched word count ``n_hit`` and ``items``.

    ``benchmark`` has ``item_id`` and ``text``. A match is a maximal run of at least ``window``
    words shared with an item, or all the words of a shorter item. It records ``start`` and
    ``length`` in words, ``item_id`` as a string, ``item_start`` and its byte range. If several
    positions in an item tie, the first is reported. Matches never cross text boundaries.

    Texts without words match nothing. Duplicate documents each produce a row. Items with a null id
    are ignored, and items sharing an id are searched separately but listed once in ``items``.

    The benchmark's size is computed first, and it is then broadcast in blocks of about
    ``block_bytes``. Each block requires one pass over the corpus. Neither ``shard_bytes`` nor
    ``block_bytes`` affects the result.
    """
    if min(window, shard_bytes, block_bytes) < 1:
        raise ValueError("The window and both sizes must be positive")
    spark = documents.sparkSession
    df = select_texts(documents, f"CAST(array() AS {_MATCHES_TYPE}) AS matches")
    with Scratch(spark) as scratch:
        items = scratch.keep(
            benchmark.selectExpr("string(item_id) AS item_id", "text")
            .dropna()
            .distinct()
        )
        (total_bytes,) = items.selectExpr(
            "sum(octet_length(text) + octet_length(item_id))"
        ).first()
        num_blocks = ceil((total_bytes or 1) / block_bytes)
        for block in range(num_blocks):
            block_items = items.filter(
                f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
            ).toArrow()
            broadcast_items = spark.sparkContext.broadcast(block_items)
            is_last = block == num_blocks - 1
            searched_df = _search_block(
                df, broadcast_items, window, shard_bytes, keep_text=not is_last
            )
            df = checkpointed(searched_df) if is_last else scratch.keep(searched_df)
            broadcast_items.unpersist()
    return df.selectExpr(
        "doc_id",
        "n_words",
        f"{_COVERED_WORDS} AS n_hit",
        "sort_array(array_distinct(matches.item_id)) AS items",
        "matches",
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop all rows whose ``doc_id`` is null or has a benchmark match, preserving every column."""
    contaminated_df = find_contamination(documents, benchmark, **options).filter(
        "n_hit > 0"
    )
    contaminated_ids = contaminated_df.selectExpr("doc_id AS _affected_id")
    valid_df = documents.filter("doc_id IS NOT NULL")
    return valid_df.join(
        contaminated_ids, valid_df["doc_id"] == contaminated_ids[0], "left_anti"
    )


def summarise_item_contamination(contamination: DataFrame) -> DataFrame:
    """Return the document count and longest match per item found by ``find_contamination``.

    Ties for the longest match are broken by smallest ``doc_id``, then earliest ``start``.
    """
    aggregations = named_columns(
        documents="count(DISTINCT doc_id)",
        best="min(struct(-length AS shortness, doc_id, start))",
    )
    return (
        contamination.selectExpr("doc_id", "inline(matches)")
        .groupBy("item_id")
        .agg(*aggregations)
        .selectExpr(
            "item_id",
            "documents",
            "-best.shortness AS longest_match",
            "best.doc_id",
            "best.start",
        )
    )


def _search_block(
    df: DataFrame,
    broadcast_items: Broadcast,
    window: int,
    shard_bytes: int,
    keep_text: bool,
) -> DataFrame:
    """Add ``n_words`` to ``df`` and merge in the matches for one block of benchmark items."""
    passthrough_cols = ["doc_id", "text"] if keep_text else ["doc_id"]

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, texts = (
            column.combine_chunks() for column in broadcast_items.value.columns
        )
        item_words = Words.of(texts)
        for shard in chunk_batches(batches, shard_bytes):
            words = Words.of(shard["text"])
            new_matches = _to_match_lists(
                SuffixArray(words).matches(item_words, window), words, item_ids
            )
            output = shard.select([*passthrough_cols, "matches"])
            yield output.append_column("n_words", pa.array(words.counts)).append_column(
                "more", new_matches
            )

    dtypes = dict(df.dtypes)
    schema = [f"{name} {dtypes[name]}" for name in (*passthrough_cols, "matches")]
    return df.mapInArrow(
        search_partition, f"{', '.join(schema)}, n_words long, more {_MATCHES_TYPE}"
    ).selectExpr(
        *passthrough_cols, "n_words", "sort_array(concat(matches, more)) AS matches"
    )


def _to_match_lists(
    matches: dict[str, np.ndarray], words: Words, item_ids: pa.Array
) -> pa.Array:
    """Convert a shard's matches to an Arrow array with one list per text."""
    text_indices = matches["text"]
    start_words = words.bounds[text_indices] + matches["start"]
    byte_offsets = words.offsets[text_indices]
    fields = {
        "start": matches["start"],
        "length": matches["length"],
        "item_id": item_ids.take(matches["item"]),
        "item_start": matches["item_start"],
        "start_byte": words.starts[start_words] - byte_offsets,
        "stop_byte": words.stops[start_words + matches["length"] - 1] - byte_offsets,
    }
    list_offsets = np.searchsorted(text_indices, np.arange(len(words.bounds)))
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(fields).to_struct_array()
    )
