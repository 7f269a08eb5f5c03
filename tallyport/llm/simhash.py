"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002; Manku et al., 2007)."""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyport.folders import Scratch
from tallyport.functions.expressions import named_columns
from tallyport.llm.hamming_join import find_hamming_edges
from tallyport.llm.text import select_texts
from tallyport.operators.components import connected_components
from tallyport.operators.joins import look_up
from tallyport.session import checkpointed

HASH_SEED = 42
# Shingles per batch, small enough that the per-bit vote counts fit in a uint16.
_VOTE_BATCH_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: each bit is a strict majority vote of the shingle hashes.

    ASCII letters are lowercased, and repeated shingles count once per occurrence. A text shorter
    than ``shingle_words`` words is a single shingle. A text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    **search_options
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest id in its component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; the search is
    exact. Texts with no words share fingerprint zero and so form a group. Duplicate rows are
    preserved. Only distinct fingerprints are searched, so exact duplicates add no search cost.
    ``search_options`` are passed to ``find_hamming_edges`` and only affect performance.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError("A shingle needs a word, and max_distance must lie in 0 to 63")

    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            fingerprints = pa.array(
                [compute_simhash(text.as_py(), shingle_words) for text in texts],
                "int64",
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    with Scratch(documents.sparkSession) as scratch:
        hashed = scratch.keep(
            select_texts(documents)
            .selectExpr("*", "xxhash64(text) AS text_hash")
            .mapInArrow(
                hash_texts, "doc_id bigint, text_hash bigint, fingerprint bigint"
            )
        )
        scratch.size_for(hashed.count())
        distinct_fingerprints = scratch.keep(
            hashed.groupBy("fingerprint").agg(*named_columns(first_id="min(doc_id)"))
        )
        edges = find_hamming_edges(
            distinct_fingerprints.select("fingerprint"),
            max_distance,
            scratch,
            **search_options
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        members = distinct_fingerprints.join(
            components, "fingerprint", "left"
        ).selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        )
        component_ids = members.groupBy("component").agg(
            *named_columns(component_id="min(first_id)")
        )
        groups = scratch.keep(look_up(members, component_ids, ["component"]))
        return checkpointed(
            hashed.join(groups, "fingerprint").select(
                "doc_id", "fingerprint", "component_id", "text_hash"
            )
        )


def drop_near_duplicate_documents(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Repeated rows count as duplicates. If an id appears with different texts, each text is kept
    unless its group contains a smaller id.
    """
    canonical_keys = (
        find_near_duplicate_groups(documents, **options)
        .filter("doc_id = component_id")
        .selectExpr("struct(doc_id, text_hash) AS _keeper")
    )
    join_key = F.expr(
        "struct(bigint(doc_id) AS doc_id, xxhash64(coalesce(text, '')) AS text_hash)"
    )
    return (
        documents.select(F.struct("*").alias("row"), join_key.alias("_keeper"))
        .join(canonical_keys, "_keeper", "left_semi")
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("_keeper").orderBy("_keeper")),
        )
        .filter("copy = 1")
        .select("row.*")
    )
