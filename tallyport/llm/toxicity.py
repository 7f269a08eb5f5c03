"""Document toxicity grading using ordinal regression on sparse text features.

Features are unigrams, prefix stems and bigrams. Each is identified by a 64-bit hash, so that hash
collisions do not make a benign word share a weight with an abusive one. Feature values increase
with relative term frequency. There is no built-in word list: all weights are learnt from labels.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.folders import Scratch
from tallyport.functions.expressions import named_columns
from tallyport.llm.arrays import find_sorted
from tallyport.llm.ordinal import SparseRows, exceedance_probabilities
from tallyport.llm.text import Terms, chunk_batches, select_texts
from tallyport.llm.working_set import (
    BLOCK_SCHEMA,
    WorkingSet,
    encode_blocks,
    merge_blocks,
)
from tallyport.session import configured

STEM_BYTES = (4, 5)
# Smoothing added to the text length, so a term in a very short text has no extreme frequency.
LENGTH_PRIOR = 100
_CHUNK_BYTES = 1 << 20
# Bytes of input text per block of the stored feature matrix.
_BLOCK_BYTES = 2 << 20
_BIGRAM_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# Each step materialises its output as a table, so its shuffle files can be deleted immediately.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes with their ``weights``, and the ``thresholds`` between the grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def train_severity(
    documents: DataFrame,
    labels: DataFrame,
    grade_count: int,
    split_top_grade: Sequence[float] = (),
    max_documents: int = 50_000,
    penalty: float = 0.1,
    features_per_pass: int = 4096,
) -> SeverityModel:
    """Fit a model to ``labels(doc_id, grade)``, where grades ascend from 0 (benign).

    Trains on at most ``max_documents`` labelled documents, sampled by a hash of their IDs. The
    result equals a fit on all their features, though ``penalty`` keeps nearly all weights at zero.
    Each pass computes every feature's gradient in Spark and adds about ``features_per_pass`` of the
    largest to the working set on the driver, until no excluded feature would get a non-zero weight.

    Labels are often just flags. In that case, ``split_top_grade`` gives the quantiles at which to
    split the top grade into finer grades, by each text's abuse density under an initial fit.

    Null grades, out-of-range grades and labels without a document are ignored. Duplicate IDs and
    texts are deduplicated, keeping the highest grade. With no labels, all grades are equally
    likely.
    """
    if grade_count < 2:
        raise ValueError("There must be at least two grades")
    texts = select_texts(documents)
    sampled_labels = (
        labels.filter(f"grade BETWEEN 0 AND {grade_count - 1}")
        .groupBy("doc_id")
        .agg(*named_columns(grade="bigint(max(grade))"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    spark = documents.sparkSession
    with Scratch(spark) as scratch, configured(spark, _SPARK_CONF):
        train_df = scratch.keep(
            texts.join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("text")
            .agg(*named_columns(grade="max(grade)"))
            .withColumn("row", F.xxhash64("text"))
        )
        metadata = (
            train_df.selectExpr("row", "grade", "octet_length(text)")
            .toArrow()
            .sort_by("row")
        )
        row_ids, grades, text_bytes = (
            column.to_numpy().copy() for column in metadata.columns
        )
        num_blocks = int(text_bytes.sum()) // (2 * _BLOCK_BYTES) + 1
        # Shuffle even and odd feature hashes sequentially to halve peak disk usage.
        even, odd = (
            scratch.keep(_build_feature_blocks(train_df, row_ids, num_blocks, parity))
            for parity in (0, 1)
        )
        model = WorkingSet(
            even.union(odd),
            len(row_ids),
            penalty,
            ceil(features_per_pass / 2 / num_blocks),
        )
        thresholds = model.fit(grades, grade_count)
        if split_top_grade:
            if (is_top_grade := grades == grade_count - 1).any():
                density = model.matrix.times(np.maximum(model.weights, 0))[is_top_grade]
                grades[is_top_grade] += np.searchsorted(
                    np.quantile(density, split_top_grade), density
                )
            thresholds = model.fit(grades, grade_count + len(split_top_grade))
    order = np.argsort(model.features)
    return SeverityModel(model.features[order], model.weights[order], thresholds)


def grade_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Predict each row's ``expected_severity``, median ``grade`` and per-grade probabilities.

    ``toxic`` is true when P(grade > 0) exceeds 0.5; ties resolve to the lower grade. Empty texts
    and texts with no known features score 0. Duplicate rows are graded independently. No shuffle
    is required.
    """

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            scores = _build_feature_matrix(chunk["text"], model.features).times(
                model.weights
            )
            exceedance_probs = exceedance_probabilities(scores, model.thresholds)
            grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "toxic": exceedance_probs[:, 0] > 0.5,
                    "expected_severity": exceedance_probs.sum(axis=1),
                    "grade": (exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
                    "grade_chances": pa.array(list(grade_probs)),
                }
            )

    return select_texts(documents).mapInArrow(
        predict_batches,
        "doc_id bigint, toxic boolean, expected_severity double, grade int, "
        "grade_chances array<double>",
    )


def _hash_features(terms: Terms) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every feature occurrence."""
    text_indices = terms.owners()
    unigrams = terms.hashes()
    bigram_starts = np.flatnonzero(text_indices[:-1] == text_indices[1:])
    bigrams = (
        unigrams[bigram_starts] * _BIGRAM_HASH_MULTIPLIER + unigrams[bigram_starts + 1]
    )
    occurrences = [(text_indices, unigrams), (text_indices[bigram_starts], bigrams)]
    for stem_length in STEM_BYTES:
        eligible = np.flatnonzero(terms.ends - terms.starts >= stem_length)
        starts = terms.starts[eligible]
        occurrences.append(
            (text_indices[eligible], ~terms.spans.of(starts, starts + stem_length))
        )
    return tuple(map(np.concatenate, zip(*occurrences)))


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Build a sparse matrix with one row per text and one column per sorted feature hash."""
    terms = Terms.of(texts)
    text_indices, hashes = _hash_features(terms)
    matched, columns = find_sorted(features, hashes)
    return _compute_term_frequencies(
        terms, text_indices[matched], columns, len(features)
    )


def _compute_term_frequencies(
    terms: Terms, text_indices: np.ndarray, columns: np.ndarray, num_features: int
) -> SparseRows:
    """Compute the square root of each feature's smoothed frequency per 100 terms of each text."""
    packed_indices, counts = np.unique(text_indices << 32 | columns, return_counts=True)
    rows = packed_indices >> 32
    columns = packed_indices & 0xFFFFFFFF
    values = np.sqrt(100 * counts / (np.diff(terms.bounds)[rows] + LENGTH_PRIOR))
    return SparseRows(rows, columns, values, (len(terms.bounds) - 1, num_features))


def _build_feature_blocks(
    train_df: DataFrame, row_ids: np.ndarray, num_blocks: int, parity: int
) -> DataFrame:
    """Build the matrix blocks for one hash ``parity``, with rows indexed by sorted ``row_ids``."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _BLOCK_BYTES):
            terms = Terms.of(chunk["text"])
            text_indices, hashes = _hash_features(terms)
            parity_mask = hashes & 1 == parity
            features, columns = np.unique(hashes[parity_mask], return_inverse=True)
            matrix = _compute_term_frequencies(
                terms, text_indices[parity_mask], columns, len(features)
            )
            reindexed = matrix._replace(
                rows=row_ids.searchsorted(chunk["row"])[matrix.rows]
            )
            yield encode_blocks(features, reindexed, num_blocks)

    return merge_blocks(train_df.mapInArrow(encode_batches, BLOCK_SCHEMA), num_blocks)
