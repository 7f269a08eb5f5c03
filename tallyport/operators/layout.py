"""Partitioning and broadcast helpers that avoid shuffling large rows unless parallelism is low."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A hash table of two million 64-bit ids takes tens of megabytes.
MAX_BROADCAST_IDS = 2_000_000
# With narrow rows, this keeps a task's hash tables and sorts at about 100 MB.
ROWS_PER_TASK = 400_000


def is_small_scan(rows: DataFrame) -> bool:
    """Return whether the file scan ``rows`` has fewer input splits than there are cores."""
    return rows.rdd.getNumPartitions() < _default_parallelism(rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Count ``rows`` and return whether they can be broadcast. Assumes all values are short."""
    return rows.count() * len(rows.columns) <= MAX_BROADCAST_IDS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough, regardless of the planner's estimate."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def estimate_partition_count(rows: DataFrame) -> int:
    """Return a partition count that keeps the rows per task bounded as the table grows.

    For an aggregate or window, AQE only coalesces partitions, and does so by compressed size, which
    is a small fraction of the in-memory size. This triggers a count of ``rows``, so pass a plain
    scan.
    """
    return max(_default_parallelism(rows), -(-rows.count() // ROWS_PER_TASK))


def repartition_if_small(documents: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores, since parsing costs far more than the shuffle."""
    return (
        documents.repartition(_default_parallelism(documents), key)
        if is_small_scan(documents)
        else documents
    )


def filter_by_ids(documents: DataFrame, included_ids: DataFrame, key: str) -> DataFrame:
    """Return the documents whose unique ``key`` is in ``included_ids``, partitioned for parsing.

    A large input is not shuffled if either the included or the excluded ids are few enough to
    broadcast, as determined by counting them. Otherwise it is shuffled once, evenly, by its unique
    key.
    """
    included_ids = included_ids.select(key)
    if is_small_scan(documents):
        return documents.repartition(_default_parallelism(documents), key).join(
            included_ids, key, "left_semi"
        )
    excluded_ids = documents.select(key).join(included_ids, key, "left_anti")
    for ids, join_type in ((included_ids, "left_semi"), (excluded_ids, "left_anti")):
        if ids.count() <= MAX_BROADCAST_IDS:
            return documents.join(F.broadcast(ids), key, join_type)
    return documents.join(included_ids, key, "left_semi")


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
