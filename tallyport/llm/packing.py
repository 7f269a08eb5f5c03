"""Length-bucketed batching of token sequences to minimise padding.

Every sequence is padded to the upper boundary of its length bucket. The boundaries are chosen to
minimise total padding across the corpus, and each bucket is split into batches that fit a token
budget.
"""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.folders import Scratch
from tallyport.functions.expressions import sql_literals
from tallyport.operators.running import total_before

# Pre-tokenization pattern that byte-level BPE vocabularies expect before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# BPE merging is quadratic in the length of a piece, so cap that length.
MAX_PIECE_CHARS = 20_000
# A piece always ends before a space followed by a word, so long texts can safely be split there.
_CHUNK_PATTERN = re.compile(rf"(?:.{{1,{MAX_PIECE_CHARS}}}|.+?)(?= \S|\Z)", re.DOTALL)


class Tokenizer:
    """Byte-level BPE tokenizer whose rank file is read once on the driver and broadcast.

    The default file is loaded from the ``TOKENIZER_DIR`` directory. Every text, including empty
    and null ones, is terminated with ``end_id``, the first id after the vocabulary.

    The output matches tokenizing the whole text at once, with one exception: an unbroken run of
    letters, digits, symbols or whitespace is split every ``MAX_PIECE_CHARS`` characters.
    """

    def __init__(self, spark: SparkSession, ranks_file: str | None = None):
        path = Path(ranks_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_id = max(ranks.values()) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)

    def count(self, text: Column | str) -> Column:
        """Return the token count of each text."""
        return self._applied(text, len, "bigint", pa.int64())

    def encode(self, text: Column | str) -> Column:
        """Return the token ids of each text."""
        return self._applied(text, np.int32, "array<int>", pa.list_(pa.int32()))

    def _applied(
        self, text: Column | str, convert, spark_type: str, arrow_type
    ) -> Column:
        ranks, end_id = self._ranks, self.end_id

        @F.arrow_udf(spark_type)
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = tiktoken.Encoding(
                "ranks",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks.value,
                special_tokens={},
            ).encode_ordinary

            def encode_text(full_text: str) -> list[int]:
                return [
                    *chain.from_iterable(map(encode, _split_into_chunks(full_text))),
                    end_id,
                ]

            for texts in batches:
                yield pa.array(
                    [convert(encode_text(value.as_py() or "")) for value in texts],
                    arrow_type,
                )

        return tokenize(text)


def _split_into_chunks(text: str) -> Iterator[str]:
    """Yield bounded chunks, split only at ``SPLIT_PATTERN`` boundaries or inside oversized pieces."""
    for chunk in _CHUNK_PATTERN.findall(text):
        is_long = len(chunk) > MAX_PIECE_CHARS
        for piece in regex.findall(SPLIT_PATTERN, chunk) if is_long else [chunk]:
            yield from (
                piece[i : i + MAX_PIECE_CHARS]
                for i in range(0, len(piece), MAX_PIECE_CHARS)
            )


def optimal_bucket_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return at most ``buckets`` upper boundaries that minimise padding for an ascending histogram.

    Uses dynamic programming: ``cost[j]`` is the minimum padded size of the ``j`` shortest lengths
    with the buckets so far. Each additional bucket covers the lengths from some ``i`` to ``j``,
    padded to the longest of them.
    """
    cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
    cost = np.concatenate([[0], lengths * cumulative_counts[1:]])
    backpointers = [np.zeros(len(cost), int)]
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_cost = cost.copy()
        best_split = np.zeros(len(cost), int)
        for j, length in enumerate(lengths, start=1):
            split_costs = prev_cost[:j] + length * (
                cumulative_counts[j] - cumulative_counts[:j]
            )
            best_split[j] = split_costs.argmin()
            cost[j] = split_costs[best_split[j]]
        backpointers.append(best_split)
    boundaries, j = [], len(lengths)
    while j:
        boundaries.append(int(lengths[j - 1]))
        j = backpointers.pop()[j]
    return boundaries[::-1]


def plan_batches(
    documents: DataFrame,
    length: Column | str,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    order: Sequence[str] = ("xxhash64(doc_id)",),
) -> DataFrame:
    """Return one row per sequence with its ``bucket``, ``padded_length``, ``batch_id`` and ``slot``.

    ``length`` is each document's token count, for example ``Tokenizer.count("text")``. Documents
    longer than ``max_length`` are split into several sequences, each covering ``n_tokens`` tokens
    from ``token_start``. Documents with a null or non-positive length are dropped. Duplicate rows
    are packed separately.

    A batch holds as many padded sequences from one bucket as fit in ``batch_tokens``, sorted
    ascending by ``order`` with ties broken by id; only a bucket's last batch may be partial. When
    boundaries give equal padding, the lower ones are chosen. Batch ids are contiguous. Only the
    length histogram, at most ``max_length`` rows, is collected to the driver.
    """
    if buckets < 1 or not 0 < max_length <= batch_tokens:
        raise ValueError(
            "There must be a bucket, and a batch must hold a sequence of max_length"
        )
    token_count = F.col(length) if isinstance(length, str) else length
    sort_key = F.struct(
        *[F.expr(term).alias(f"by_{i}") for i, term in enumerate(order)]
    )
    # Evaluate the sort key first: it may depend on row position, and the tokenizer UDF reads ahead.
    doc_lengths = (
        documents.filter("doc_id IS NOT NULL")
        .withColumn("_turn", sort_key)
        .select(
            F.col("doc_id").cast("bigint"),
            token_count.cast("bigint").alias("doc_tokens"),
            "_turn",
        )
    )
    with Scratch(documents.sparkSession) as scratch:
        sequences = (
            scratch.keep(doc_lengths)
            .filter("doc_tokens > 0")
            .selectExpr(
                "*",
                f"explode(sequence(0L, doc_tokens - 1, {max_length}L)) AS token_start",
            )
            .selectExpr(
                "*", f"int(least(doc_tokens - token_start, {max_length})) AS n_tokens"
            )
        )
        histogram = sorted(sequences.groupBy("n_tokens").count().collect()) or [
            (max_length, 0)
        ]
        lengths, counts = np.array(histogram, np.int64).T
        boundaries = np.array(optimal_bucket_boundaries(lengths, counts, buckets))
        bucket_expr = " + ".join(
            f"int(n_tokens > {boundary})" for boundary in boundaries
        )
        ranked = total_before(
            sequences.selectExpr("*", f"{bucket_expr} AS bucket"),
            "place",
            "1",
            ["_turn", "doc_id", "token_start", "doc_tokens"],
            ["bucket"],
        )
    capacities = batch_tokens // boundaries
    bucket_sizes = np.diff(
        np.cumsum(counts)[np.searchsorted(lengths, boundaries)], prepend=0
    )
    batch_counts = -(-bucket_sizes // capacities)
    padded_length, capacity, first_batch_id = (
        f"array({sql_literals(values)})[bucket]"
        for values in (boundaries, capacities, np.cumsum(batch_counts) - batch_counts)
    )
    return ranked.selectExpr(
        "* EXCEPT (_turn, place)",
        f"{padded_length} AS padded_length",
        f"{first_batch_id} + place DIV {capacity} AS batch_id",
        f"int(place % {capacity}) AS slot",
    )


def materialise_batches(
    documents: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build the planned batches, with ``input_ids`` padded with the end id and their ``lengths``.

    ``documents`` must have one row per id, and ``plan`` must be built with the same tokenizer.
    """
    encoded = documents.select("doc_id", tokenizer.encode("text").alias("ids"))
    padding = f"array_repeat({tokenizer.end_id}, padded_length - n_tokens)"
    padded = f"concat(slice(ids, int(token_start) + 1, n_tokens), {padding})"
    return (
        plan.join(encoded, "doc_id")
        .groupBy("batch_id", "padded_length")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(slot, n_tokens, {padded} AS ids))) AS slots"
            )
        )
        .selectExpr(
            "batch_id",
            "padded_length",
            "slots.n_tokens AS lengths",
            "slots.ids AS input_ids",
        )
    )
