"""Tables partitioned by year and hash bucket, so merge cost scales with the delivery size.

A delivery covers either a few months of all products or all years of a few products. Partitioning
by year limits the first kind to a few partitions, and hash bucketing by product limits the second.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyport.functions.expressions import named_columns
from tallyport.functions.periods import year_of
from tallyport.operators.frames import union_by_name
from tallyport.operators.layout import MAX_BROADCAST_IDS
from tallyport.sources.workspace import Workspace, partition_path_expr

YEAR_PARTITION_SPEC = {"calendar_year": year_of("date_key")}
# The bucket count is fixed when a table is first partitioned. Raise this for tables that will grow.
MIN_BUCKETS_CONF_KEY = "spark.tallyport.minBuckets"
_ROWS_PER_BUCKET = 200_000_000


def compute_bucket_count(rows: DataFrame) -> int:
    """Return the number of hash buckets for a table containing ``rows``."""
    min_buckets = int(rows.sparkSession.conf.get(MIN_BUCKETS_CONF_KEY, "8"))
    return max(min_buckets, rows.count() // _ROWS_PER_BUCKET)


def resolve_partition_spec(
    workspace: Workspace, name: str, rows: DataFrame, subject: str
) -> dict[str, str]:
    """Return the table's partition spec if it is already bucketed, or a new one sized for ``rows``."""
    current_spec = workspace.about(name)["division"]
    if "hash_bucket" in current_spec:
        return current_spec
    return {
        **YEAR_PARTITION_SPEC,
        "hash_bucket": f"int(pmod(xxhash64({subject}), {compute_bucket_count(rows)}))",
    }


class PartitionedTable:
    """The table ``name``, currently containing ``rows`` and hash-bucketed by the column ``subject``.

    An incoming row can only match stored rows with the same pruning key: ``subject`` and
    ``date_key``. The incoming pruning keys are broadcast if their count is small enough. Otherwise
    the key is coarsened to ``subject`` and year, and if there are still too many, whole partitions
    are merged.
    """

    def __init__(self, workspace: Workspace, name: str, rows: DataFrame, subject: str):
        self._workspace = workspace
        self._name = name
        self._subject = subject
        self.division = resolve_partition_spec(workspace, name, rows, subject)
        self.rows = rows.drop(*self.division)
        self._is_divided = workspace.about(name)["division"] == self.division

    def met_by(self, incoming: DataFrame) -> DataFrame:
        """Return the stored rows that could match ``incoming``."""
        return self._split(incoming, self._slot_counts(incoming))[0]

    def merge(
        self,
        incoming: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **write_options: Any,
    ) -> dict[str, Any]:
        """Write ``merge_fn(stored, incoming)`` and return the write metrics.

        ``write_options`` are forwarded to ``Workspace.draft``. Stored rows that cannot match an
        incoming row bypass the merge. Once the table is partitioned, partitions without incoming
        rows are neither read nor rewritten.
        """
        sizes = self._slot_counts(incoming)
        if self._is_divided and not sizes:
            return {}
        candidate_df, passthrough_df = self._split(incoming, sizes)
        return self._workspace.write(
            self._name,
            union_by_name(merge_fn(candidate_df, incoming), passthrough_df),
            divide_by=self.division,
            keep_other_parts=self._is_divided,
            columns=self.rows.columns,
            **write_options,
        )

    def _slot_counts(self, incoming: DataFrame) -> dict[str, Row]:
        """Count the incoming subject-year pairs (``years``) and ``rows`` per partition.

        ``rows`` is an upper bound on the number of fine-grained pruning keys.
        """
        subject_year_counts = incoming.groupBy(
            self._subject, *named_columns(**self.division)
        ).count()
        path_expr = partition_path_expr({column: column for column in self.division})
        sizes = subject_year_counts.groupBy(*named_columns(part=path_expr)).agg(
            *named_columns(years="count(*)", rows="sum(count)")
        )
        return {size.part: size for size in sizes.collect()}

    def _split(
        self, incoming: DataFrame, sizes: dict[str, Row]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the partitions in ``sizes`` into rows that could match ``incoming`` and the rest."""
        stored_df = self.rows
        if self._is_divided:
            partitions_df = self._workspace.read_parts(self._name, self.division, sizes)
            stored_df = union_by_name(
                self.rows.limit(0), partitions_df.drop(*self.division)
            )
        if sum(size.years for size in sizes.values()) > MAX_BROADCAST_IDS:
            return stored_df, stored_df.limit(0)
        is_small = sum(size.rows for size in sizes.values()) <= MAX_BROADCAST_IDS
        pruning_key = f"xxhash64({self._subject}, {'date_key' if is_small else year_of('date_key')})"
        incoming_keys = F.broadcast(
            incoming.selectExpr(f"{pruning_key} AS _slot").distinct()
        )
        join_condition = F.expr(f"{pruning_key} = _slot")
        return stored_df.join(
            incoming_keys, join_condition, "left_semi"
        ), stored_df.join(incoming_keys, join_condition, "left_anti")
