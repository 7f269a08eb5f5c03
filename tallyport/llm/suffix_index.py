"""An incremental suffix index, stored as a logarithmic number of levels.

Each new batch gets its own sparse suffix array, which is merge-joined with every existing level
to find suffixes with an identical head. The batch then becomes a level itself, and levels of equal
size are compacted like carries in a binary counter (Bentley and Saxe, 1980). After ``n`` batches
there are about ``log n`` levels, and each entry has been rewritten about ``log n`` times.

Each level is a Parquet table, bucketed and sorted by head. Matching is therefore a sort-merge join
and compaction is a sorted union, and neither requires a shuffle.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyport.folders import JournalFolder
from tallyport.llm.suffix_arrays import ENTRY_SCHEMA, SEGMENT_SCHEMA, SuffixSampler
from tallyport.llm.text import chunk_batches, select_texts
from tallyport.operators.frames import empty_table
from tallyport.session import configured

_SEGMENT_COLUMNS = "doc_id, start, windows, lead, digest_high, digest_low"
_MATCH_SCHEMA = f"{SEGMENT_SCHEMA}, head_hash bigint"
_LEVEL_SCHEMA = f"{ENTRY_SCHEMA}, is_leader boolean, is_matched boolean"
_BUCKET_KEY = ["head", "salt"]
_CHUNK_BYTES = 2 << 20
# Heads and hashes have high cardinality, so dictionary encoding would be wasted work.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
_SPARK_CONF = {
    # Each bucket is a single sorted file, so the planner can rely on its ordering and skip sorts.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


class SuffixIndex:
    """A suffix index stored at ``path``, shared by all executors. Supports one writer at a time.

    ``buckets`` is fixed at creation; allow one per 100 MB of text to be indexed. An existing index
    uses its stored settings. Batches are committed atomically, so a failed ``add`` is safe to
    retry. Levels written by an earlier run remain on disk after compaction; only the directories
    listed in ``levels`` and ``batches`` are still needed.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int, sampling: SuffixSampler
    ):
        self._spark = spark
        self._folder = JournalFolder(spark, path)
        state = self._folder.last_note("state") or {}
        self.buckets: int = state.get("buckets", buckets)
        self.sampling = SuffixSampler(**state.get("sampling", asdict(sampling)))
        # Oldest first: level directories with their batch counts, and per-batch match directories.
        self.levels: dict[str, int] = state.get("levels", {})
        self.batches: list[str] = state.get("batches", [])

    def add(self, documents: DataFrame) -> None:
        """Index a batch of documents and write their matches. IDs must be unique and new."""
        with configured(self._spark, _SPARK_CONF):
            self._merge_equal_levels()
            level_name = self._write_level(self._suffix_array(documents))
            matches_dir = self._folder.fresh("matches_")
            with self._opened(level_name, *self.levels) as (new_df, *existing_dfs):
                match_dfs = [
                    new_df.filter("is_matched").selectExpr(
                        f"struct({_SEGMENT_COLUMNS}) AS entry", "head"
                    )
                ]
                match_dfs += [
                    _merge_join_levels(new_df, old_df) for old_df in existing_dfs
                ]
                reduce(DataFrame.union, match_dfs).selectExpr(
                    "entry.*", "nvl2(head, xxhash64(head), NULL) AS head_hash"
                ).write.parquet(f"{self._folder.path}/{matches_dir}")
        self._commit({**self.levels, level_name: 1}, [*self.batches, matches_dir])

    def matches(self, batches: slice = slice(None)) -> DataFrame:
        """Return the segments that the selected ``add`` calls found to share a head with another.

        These cover every occurrence of every duplicate window. A null ``head_hash`` marks a run of
        windows already known to have occurred earlier. A segment may appear more than once.
        """
        paths = [f"{self._folder.path}/{name}" for name in self.batches[batches]]
        if not paths:
            return empty_table(self._spark, _MATCH_SCHEMA)
        return self._spark.read.schema(_MATCH_SCHEMA).parquet(*paths)

    def _suffix_array(self, documents: DataFrame) -> DataFrame:
        """Sort the batch's anchored suffixes and flag those that share a head with a neighbour."""
        sampler = self.sampling

        def sample_suffixes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(sampler.suffix_array, chunk_batches(batches, _CHUNK_BYTES))

        head_window = "OVER (PARTITION BY head, salt ORDER BY doc_id, start)"
        return (
            select_texts(documents)
            .mapInArrow(sample_suffixes, ENTRY_SCHEMA)
            .repartition(self.buckets, *_BUCKET_KEY)
            .selectExpr(
                "*",
                f"salt = 0 AND lag(start) {head_window} IS NULL AS is_leader",
                f"lead(start) {head_window} IS NOT NULL AS is_followed",
            )
            .selectExpr(
                "* EXCEPT (is_followed)", "is_followed OR NOT is_leader AS is_matched"
            )
        )

    def _merge_equal_levels(self) -> None:
        """Compact equal-sized levels. Deferred until the next batch to avoid a needless last merge.

        Entries are deduplicated by head: later joins need only one, and the rest are already
        recorded as matches.
        """
        while len(self.levels) > 1:
            *other_levels, (older, older_size), (newer, newer_size) = (
                self.levels.items()
            )
            if older_size != newer_size:
                return
            with self._opened(older, newer) as level_dfs:
                older_df, newer_df = (df.filter("is_leader") for df in level_dfs)
                newer_only_df = newer_df.join(
                    older_df.hint("merge"), _BUCKET_KEY, "left_anti"
                )
                merged = self._write_level(older_df.unionByName(newer_only_df))
            self._commit({**dict(other_levels), merged: 2 * older_size}, self.batches)
            self._folder.retire(older)
            self._folder.retire(newer)

    def _write_level(self, entries: DataFrame) -> str:
        name = self._folder.fresh("level_")
        entries.write.bucketBy(self.buckets, *_BUCKET_KEY).sortBy(
            *_BUCKET_KEY
        ).saveAsTable(
            name, "parquet", path=f"{self._folder.path}/{name}", **_PARQUET_OPTIONS
        )
        self._spark.sql(f"DROP TABLE {name}")
        return name

    @contextmanager
    def _opened(self, *level_names: str) -> Iterator[list[DataFrame]]:
        """Temporarily register levels in the catalog, the planner's only source of bucket specs."""
        try:
            for name in level_names:
                self._spark.sql(f"""CREATE TABLE {name} ({_LEVEL_SCHEMA}) USING parquet
                    CLUSTERED BY (head, salt) SORTED BY (head, salt) INTO {self.buckets} BUCKETS
                    LOCATION '{self._folder.path}/{name}'""")
            yield [self._spark.table(name) for name in level_names]
        finally:
            for name in level_names:
                self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _commit(self, levels: dict[str, int], batches: list[str]) -> None:
        settings = {"buckets": self.buckets, "sampling": asdict(self.sampling)}
        self._folder.add_note(
            "state", {**settings, "levels": levels, "batches": batches}
        )
        self.levels, self.batches = levels, batches


def _merge_join_levels(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Join two levels on head and return the matching entries not yet flagged as matched."""
    left, right = (
        level_df.filter("is_leader").selectExpr(
            *_BUCKET_KEY, f"IF(is_matched, NULL, struct({_SEGMENT_COLUMNS})) AS {alias}"
        )
        for level_df, alias in ((new_df, "new"), (old_df, "old"))
    )
    return (
        left.join(right.hint("merge"), _BUCKET_KEY)
        .selectExpr("explode(array(new, old)) AS entry", "head")
        .filter("entry IS NOT NULL")
    )
