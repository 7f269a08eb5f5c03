"""Train a neural language model on a corpus and score documents with it.

Tokens are the words of a text, ASCII-lowercased, followed by one end token. Every token in the
training documents is counted and trained on. The most frequent tokens get their own symbols in the
network. All others, including unseen tokens, share one *rare* symbol, whose probability is split
among them in proportion to their smoothed counts. The counts remain a distributed table.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.folders import Scratch
from tallyport.functions.expressions import named_columns
from tallyport.llm.log_bilinear import STRIP_TOKENS, LogBilinear
from tallyport.llm.text import chunk_batches, select_texts
from tallyport.session import checkpointed

# Additive smoothing applied to every count, including a single class for all unseen tokens.
SMOOTHING = 0.5
_CHUNK_BYTES = 2 << 20
_MAX_BUFFERED_COUNTS = 1_000_000
_ROWS_PER_BLOCK = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    The corpus is split into ``rounds`` shards. For each shard, every task trains a replica of the
    network on its own documents, and the replicas are averaged. ``max_broadcast`` limits the number
    of tokens whose counts are broadcast, and ``max_token_bytes`` their length; other counts are
    looked up with a join. Updates are pre-aggregated in groups of ``tasks_per_sum`` tasks to limit
    the fan-in of any one reducer.
    """

    max_symbols: int = 30_000
    min_count: int = 3
    context: int = 3
    dimensions: int = 16
    noise_draws: int = 2
    learning_rate: float = 0.15
    batch_tokens: int = 2048
    rounds: int = 2
    max_broadcast: int = 250_000
    max_token_bytes: int = 64
    tasks_per_sum: int = 256


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its token counts.

    ``counts(token, count)`` holds all tokens, and ``frequent`` the top ones by descending count.
    Symbol 0 of the network is the rare symbol, and symbol ``i + 1`` is frequent token ``i``.
    ``tokens`` is the sum of the counts and ``mass`` is the sum of the smoothed counts.
    """

    counts: DataFrame
    tokens: int
    mass: float
    frequent: pa.Table
    network: LogBilinear


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count tokens and train the network on all ``documents``, including duplicate rows.

    With an empty corpus, every token is unseen and has probability 1. The weights are reproducible
    across runs, but depend on how the documents are partitioned.
    """
    texts = select_texts(documents)
    counts = checkpointed(
        texts.mapInArrow(_count_tokens, "token string, count bigint")
        .groupBy("token")
        .agg(*named_columns(count="sum(count)"))
    )
    num_tokens, num_distinct = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    mass = num_tokens + SMOOTHING * (num_distinct + 1)
    frequent = _most_frequent_tokens(counts, config)
    symbol_counts = frequent["count"].to_numpy()[: config.max_symbols] + SMOOTHING
    prior = np.append(mass - symbol_counts.sum(), symbol_counts) / mass
    network = LogBilinear(prior, config.context, config.dimensions)
    vocabulary = frequent["token"][: len(symbol_counts)].combine_chunks()
    state = _initial_state(network, config)
    for round_index in range(config.rounds):
        shard = texts.filter(f"pmod(xxhash64(doc_id), {config.rounds}) = {round_index}")
        state = _train_round(shard, vocabulary, prior, state, config)
    network.weights = np.ascontiguousarray(state[:, :-1])
    return LanguageModel(counts, num_tokens, mass, frequent, network)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, log10 probabilities and ``perplexity`` for each row.

    ``score`` comes from the network, and ``base_score`` from the smoothed counts alone. An empty
    text consists of just the end token. Duplicate rows are scored separately.
    """
    network, mass = model.network, model.mass
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model.frequent, network.prior, network.context, network.weights)
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, prior, context, weights = model_bc.value
        local_network = LogBilinear(prior, context, weights.shape[1], weights)
        for chunk in chunk_batches(batches, 2 * _CHUNK_BYTES):
            yield _score_chunk(chunk, frequent, local_network, mass)

    schema = (
        "doc_id bigint, n_tokens bigint, base double, lift double, missed array<string>"
    )
    with Scratch(documents.sparkSession) as scratch:
        partial_scores = scratch.keep(
            select_texts(documents)
            .mapInArrow(score_partition, schema)
            .selectExpr(
                "*", "size(missed) AS n_missed", "monotonically_increasing_id() AS row"
            )
        )
        # Tokens missing from the broadcast were scored as unseen. Correct those that have a count.
        corrections = (
            partial_scores.selectExpr("row", "explode(missed) AS token")
            .join(model.counts, "token")
            .groupBy("row")
            .agg(
                *named_columns(
                    n_found="count(*)", gain=f"sum(log10(1 + count / {SMOOTHING}D))"
                )
            )
        )
        return checkpointed(
            partial_scores.join(corrections, "row", "left").selectExpr(
                "doc_id",
                "n_tokens",
                "n_tokens - n_missed + coalesce(n_found, 0) AS n_known",
                "base + coalesce(gain, 0) AS base_score",
                "base_score + lift AS score",
                "pow(10, -score / n_tokens) AS perplexity",
            )
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and each text's offset. The end token is the empty string."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return token_lists.flatten(), token_lists.offsets.to_numpy()


def _ranks(tokens: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each token's 1-based index in ``vocabulary``, or 0 if it is out of vocabulary."""
    return pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy() + 1


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return sums.rename_columns(["token", "count"]).to_batches()

    buffer = []
    for chunk in chunk_batches(batches, 2 * _CHUNK_BYTES):
        buffer.append(pc.value_counts(_tokenize(chunk["text"])[0]))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _most_frequent_tokens(counts: DataFrame, config: TrainingConfig) -> pa.Table:
    """Return the top tokens, using a cutoff from the histogram of counts to keep the sort small."""
    eligible = counts.filter(
        f"count >= {config.min_count} AND octet_length(token) <= {config.max_token_bytes}"
    )
    cutoff = (
        eligible.groupBy("count")
        .agg(*named_columns(tokens="count(*)"))
        .selectExpr("count", "sum(tokens) OVER (ORDER BY count DESC) - tokens AS above")
        .filter(f"above < {config.max_broadcast}")
        .agg(F.min("count"))
        .first()[0]
    )
    top_tokens = eligible.filter(f"count >= {cutoff or 0}").orderBy(
        F.desc("count"), "token"
    )
    return top_tokens.limit(config.max_broadcast).toArrow().combine_chunks()


def _initial_state(network: LogBilinear, config: TrainingConfig) -> np.ndarray:
    """Return the weights, with the AdaGrad squared-gradient accumulator as the last column.

    Rows used many times per batch start with smaller step sizes to avoid overshooting.
    """
    uses_per_batch = network.uses(config.noise_draws) * config.batch_tokens
    return np.column_stack([network.weights, 1 + (uses_per_batch / 8) ** 2]).astype(
        np.float32
    )


def _train_round(
    texts: DataFrame,
    vocabulary: pa.Array,
    prior: np.ndarray,
    state: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Return ``state`` after one pass over ``texts``.

    Each task's update to a row is weighted by its share of that row's squared gradients.
    """
    model_bc = texts.sparkSession.sparkContext.broadcast((vocabulary, prior, state))

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        update = _compute_local_update(batches, *model_bc.value, config)
        blocks = np.split(update, range(_ROWS_PER_BLOCK, len(update), _ROWS_PER_BLOCK))
        return _serialize_blocks(
            {block_id: rows for block_id, rows in enumerate(blocks) if rows.any()}
        )

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block_id, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                sums[block_id] = sums.get(block_id, 0) + _cells(cells).astype(float)
        return _serialize_blocks(sums)

    schema = "block bigint, cells binary"
    sums = (
        texts.mapInArrow(train_partition, schema)
        .selectExpr("*", f"spark_partition_id() DIV {config.tasks_per_sum} AS team")
        .repartition("block", "team")
        .mapInArrow(sum_blocks, schema)
        .repartition("block")
        .mapInArrow(sum_blocks, schema)
        .toArrow()
    )
    model_bc.unpersist()
    update = np.zeros_like(state)
    for block_id, cells in zip(sums["block"].to_pylist(), sums["cells"]):
        rows = _cells(cells).reshape(-1, state.shape[1])
        update[block_id * _ROWS_PER_BLOCK :][: len(rows)] = rows
    update[:, :-1] /= np.maximum(update[:, -1:], np.float32(1e-20))
    return state + update


def _compute_local_update(
    batches: Iterable[pa.RecordBatch],
    vocabulary: pa.Array,
    prior: np.ndarray,
    state: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Run AdaGrad over a partition's tokens and return each row's weighted delta.

    The last column holds the averaging weight: the squared gradients that the row accumulated.
    """
    network = LogBilinear(prior, config.context, config.dimensions, state[:, :-1])
    squared_grads = state[:, -1].copy()
    batch_size = max(config.batch_tokens // STRIP_TOKENS, 1)
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        tokens, offsets = _tokenize(chunk["text"])
        rng = np.random.default_rng(chunk["doc_id"][0].as_py() % 2**63)
        strips = rng.permutation(network.strips(_ranks(tokens, vocabulary), offsets))
        for start in range(0, len(strips), batch_size):
            contrasts = network.contrasts(
                strips[start : start + batch_size], config.noise_draws, rng
            )
            network.learn(
                strips[start : start + batch_size],
                *contrasts,
                squared_grads,
                config.learning_rate,
            )
    update_weights = squared_grads - state[:, -1]
    return np.column_stack(
        [(network.weights - state[:, :-1]) * update_weights[:, None], update_weights]
    )


def _serialize_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if blocks:
        cells = [rows.astype(np.float32).tobytes() for rows in blocks.values()]
        yield pa.record_batch({"block": list(blocks), "cells": cells})


def _cells(serialized: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(serialized.as_buffer(), np.float32)


def _score_chunk(
    chunk: pa.RecordBatch, frequent: pa.Table, network: LogBilinear, mass: float
) -> pa.RecordBatch:
    """Return each text's ``base`` score, the network's ``lift`` over it, and ``missed`` tokens.

    Missed tokens are those not in ``frequent``. A token's probability given its symbol is the same
    under both models, so the lift does not need the token counts.
    """
    tokens, offsets = _tokenize(chunk["text"])
    ranks = _ranks(tokens, frequent["token"].combine_chunks())
    symbols = np.where(ranks < len(network.prior), ranks, 0)
    base = np.log10((np.append(0, frequent["count"].to_numpy()) + SMOOTHING) / mass)[
        ranks
    ]
    lift = network.log_probabilities(network.histories(symbols, offsets), symbols)
    lift -= np.log(network.prior)[symbols]
    oov_indices = np.flatnonzero(ranks == 0)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(offsets).astype(np.int64),
            "base": np.add.reduceat(base, offsets[:-1]),
            "lift": np.add.reduceat(lift, offsets[:-1]) / log(10),
            "missed": pa.ListArray.from_arrays(
                oov_indices.searchsorted(offsets), tokens.take(oov_indices)
            ),
        }
    )
