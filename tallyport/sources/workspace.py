"""Table storage for job inputs and outputs.

The *data directory* is read-only and holds the inputs, one ``NAME.parquet`` file or directory
each. The *work directory* holds all job output. A table written there shadows the input of the
same name, so each job sees the warehouse state produced by the previous job.

Each table has a fixed path that contains only its current rows. A write goes to a draft directory
first, then a commit log entry is added and the draft is renamed into place. If a job fails before
the entry is added, the table is unchanged; if it fails afterwards, the next access completes the
commit. Files written by earlier runs are moved to ``_superseded`` rather than deleted.
"""

import logging
import threading
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyport.folders import JournalFolder
from tallyport.functions.expressions import named_columns, is_in
from tallyport.functions.periods import in_year_range
from tallyport.operators.frames import (
    conform_to_schema,
    empty_table,
    observe_metrics,
    union_by_name,
)
from tallyport.schemas import AUDIT_KEY_DDL, COLUMN_DEFAULTS, FACT_TABLES, TABLE_SCHEMAS
from tallyport.session import get_shared_dir

log = logging.getLogger("tallyport")

_DRAFTS = "_drafts"
_NOTES = "_commits"
_RETIRED = "_superseded"
# The partition path that represents the whole table.
_ROOT_PARTITION = ""
_COMMIT_LOCK = threading.RLock()

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "quoteAll": "true",
        "escape": '"',
        # Defaults to the NUL character, which would then be dropped from quoted values.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.load(f"{data_dir}/{name}.parquet", "parquet", TABLE_SCHEMAS[name])


def read_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None, *names: str
) -> list[DataFrame]:
    """Read the current version of each named table for a read-only query."""
    if work_dir is None:
        return [read_input(spark, data_dir, name) for name in names]
    return Workspace(spark, data_dir, work_dir).tables(*names)


def conform_to_table_schema(name: str, rows: DataFrame) -> DataFrame:
    """Conform ``rows`` to the table's declared schema, plus the audit key for fact tables."""
    return conform_to_schema(
        rows,
        TABLE_SCHEMAS[name] + (f", {AUDIT_KEY_DDL}" if name in FACT_TABLES else ""),
        COLUMN_DEFAULTS,
    )


class Workspace:
    """Reads and writes tables using a data directory and a work directory.

    A job needs exclusive access to a table while writing it. If ``work_dir`` is omitted, the job
    is a dry run that writes to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.folder = JournalFolder(
            spark, work_dir or f"{get_shared_dir(spark)}/tallyport-{uuid4().hex}"
        )

    def input(self, name: str) -> DataFrame:
        """Read the input table from the data directory, ignoring any later writes."""
        return read_input(self.spark, self.data_dir, name)

    def is_written(self, name: str) -> bool:
        return self.about(name)["version"] > 0

    def exists(self, name: str) -> bool:
        if self.is_written(name):
            return True
        return f"{name}.parquet" in JournalFolder(self.spark, self.data_dir).children(
            ""
        )

    def read(self, name: str, predicate: str = "true") -> DataFrame:
        """Read the latest committed version of a table, falling back to the input table.

        ``predicate`` may reference partition columns.
        """
        commit_info = self.about(name)
        if commit_info["version"]:
            return self._load(commit_info, name, predicate)
        if name not in TABLE_SCHEMAS:
            raise FileNotFoundError(f"No job has written {name} to {self.folder.path}")
        return self.input(name).filter(predicate)

    def read_parts(
        self, name: str, partition_spec: Mapping[str, str], partitions: Iterable[str]
    ) -> DataFrame:
        """Read ``partitions``, with partition pruning if the table uses ``partition_spec``."""
        stored_spec = self.about(name)["division"]
        partition_exprs = {
            key: key if stored_spec.get(key) == expr else expr
            for key, expr in partition_spec.items()
        }
        return self.read(name, is_in(partition_path_expr(partition_exprs), partitions))

    def read_years(self, name: str, first_year: int, last_year: int) -> DataFrame:
        """Read a year range from a fact table, with partition pruning if partitioned by year."""
        predicate = in_year_range("date_key", first_year, last_year)
        if "calendar_year" in self.about(name)["division"]:
            predicate += f" AND calendar_year BETWEEN {first_year} AND {last_year}"
        return self.read(name, predicate)

    def read_or_empty(self, name: str) -> DataFrame:
        """Read an optional table, or return an empty DataFrame with its declared schema."""
        return (
            self.read(name)
            if self.exists(name)
            else empty_table(self.spark, TABLE_SCHEMAS[name])
        )

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def as_found(self, name: str) -> DataFrame:
        """Read an existing table with its stored schema rather than the declared one."""
        if self.is_written(name):
            return self.read(name)
        return self.spark.read.parquet(self.location(name), mergeSchema=True)

    def load_target(self, name: str) -> DataFrame:
        """Read a merge target with all declared and stored columns; empty if it does not exist."""
        target_df = (
            self.as_found(name)
            if self.exists(name)
            else empty_table(self.spark, TABLE_SCHEMAS[name])
        )
        return conform_to_table_schema(name, target_df)

    def location(self, name: str) -> str:
        """Return the path that holds only the table's current rows, readable by any tool."""
        if self.is_written(name):
            return f"{self.folder.path}/{name}"
        return f"{self.data_dir}/{name}.parquet"

    def superseded(self, name: str) -> list[str]:
        """List the directories of superseded data, which can be deleted while no job is running."""
        superseded_dir = f"{_RETIRED}/{name}"
        return [
            f"{self.folder.path}/{superseded_dir}/{child}"
            for child in self.folder.children(superseded_dir)
        ]

    def about(self, name: str) -> dict[str, Any]:
        """Return the latest commit's metadata, first completing the commit if it was interrupted.

        Includes the ``version``, partition spec (``division``) and metrics (``figures``).
        """
        with _COMMIT_LOCK:
            commit_info = self.folder.last_note(f"{_NOTES}/{name}")
            if commit_info and self.folder.exists(commit_info["draft"]):
                self._move_in(commit_info)
        return commit_info or {"version": 0, "division": {}, "figures": {}}

    def commits_since(self, name: str, version: int) -> list[dict[str, Any]]:
        """Return the commit log entries after ``version``, oldest first."""
        return list(self.folder.notes(f"{_NOTES}/{name}", version))

    def parts_written_since(self, name: str, version: int) -> set[str] | None:
        """Return partitions written or removed after ``version``, or ``None`` if all may differ."""
        commits = self.commits_since(name, version)
        partitions = {
            partition
            for commit in commits
            for partition in (*commit["parts"], *commit["replaced"])
        }
        return None if version == 0 or _ROOT_PARTITION in partitions else partitions

    def draft(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        divide_by: str | Mapping[str, str] | None = None,
        figures: Mapping[str, str] | None = None,
        columns: Sequence[str] | None = None,
        order: Sequence[str] = (),
        skip_rebalance: bool = False,
    ) -> dict[str, Any]:
        """Write ``rows`` to an uncommitted draft directory and return the metadata for ``commit``.

        ``divide_by`` is a partition column or a mapping of partition columns to expressions. With
        a mapping, rows are also rebalanced to limit the number of files per partition; set
        ``skip_rebalance`` if they are already distributed that way.
        ``figures`` are aggregate metrics to observe during the write. They can reference any
        column, even if ``columns`` restricts which ones are stored.
        Files are sorted by ``order`` so that selective filters can skip most of their pages.
        """
        columns = list(columns or rows.columns)
        partition_spec = (
            {divide_by: divide_by}
            if isinstance(divide_by, str)
            else dict(divide_by or {})
        )
        if isinstance(divide_by, Mapping):
            derived_columns = {
                key: expr for key, expr in partition_spec.items() if key not in columns
            }
            rows = rows.select("*", *named_columns(**derived_columns))
            rows = rows if skip_rebalance else rows.hint("rebalance", *partition_spec)
        if figures:
            rows, observation = observe_metrics(rows, **figures)
        rows = rows.selectExpr(
            *[f"`{column}`" for column in dict.fromkeys([*columns, *partition_spec])]
        )
        if order:
            rows = rows.sortWithinPartitions(*partition_spec, *order)
        draft_dir = self.folder.fresh(f"{_DRAFTS}/")
        path = f"{self.folder.path}/{draft_dir}"
        options = FORMAT_OPTIONS[file_format]
        rows.write.save(path, file_format, partitionBy=list(partition_spec), **options)
        return {
            "table": name,
            "draft": draft_dir,
            "format": file_format,
            "columns": columns,
            "schema": ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes),
            "division": partition_spec,
            "figures": observation.get if figures else {},
        }

    def commit(
        self,
        commit_info: dict[str, Any],
        overwrite_partitions: Iterable[str] | None = None,
    ) -> None:
        """Commit a draft, overwriting the whole table by default.

        If ``overwrite_partitions`` is given, replace only those and the partitions in the draft.
        """
        name = commit_info["table"]
        partitions = [_ROOT_PARTITION]
        with _COMMIT_LOCK:
            last_commit = self.about(name)
            version = last_commit["version"] + 1
            if overwrite_partitions is None or version == 1:
                replaced = [_ROOT_PARTITION] if self.folder.exists(name) else []
            else:
                partitions = self._parts(
                    commit_info["draft"], len(commit_info["division"])
                )
                affected = sorted({*partitions, *overwrite_partitions})
                replaced = [
                    partition
                    for partition in affected
                    if self.folder.exists(_join_path(name, partition))
                ]
            commit_info = commit_info | {
                "version": version,
                "parts": partitions,
                "replaced": replaced,
            }
            self.folder.add_note(f"{_NOTES}/{name}", commit_info)
            self._move_in(commit_info)

    def write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        keep_other_parts: bool = False,
        **draft_options: Any,
    ) -> dict[str, Any]:
        """Write and commit ``rows`` in one step, and return the observed metrics.

        This invalidates any DataFrames that read from the replaced files.
        """
        commit_info = self.draft(name, rows, file_format, **draft_options)
        self.commit(commit_info, [] if keep_other_parts else None)
        return commit_info["figures"]

    def write_changes(self, name: str, rows: DataFrame) -> None:
        """Overwrite an unpartitioned table, skipping the commit if its contents are unchanged."""
        commit_info = self.draft(name, rows)
        if self.about(name).get("schema") == commit_info["schema"]:
            draft_df = self._load(commit_info, commit_info["draft"])
            existing_df = self.read(name)
            if (
                draft_df.exceptAll(existing_df)
                .union(existing_df.exceptAll(draft_df))
                .isEmpty()
            ):
                self.folder.retire(commit_info["draft"])
                return
        self.commit(commit_info)

    def publish(self, name: str, rows: DataFrame, csv: bool = False) -> DataFrame:
        """Write ``rows`` under ``evidence/`` as JSON and optionally CSV, and read them back."""
        self.write(f"evidence/{name}", rows, "json")
        published_df = self.read(f"evidence/{name}")
        if csv:
            self.write(f"evidence/{name}_csv", published_df, "csv")
        return published_df

    def publish_checks(
        self,
        name: str,
        checks: DataFrame,
        fail_if: str = "false",
        warn_if: str = "false",
    ) -> DataFrame:
        """Publish check results, one row per check, and report the most severe outcome."""
        checks, observation = observe_metrics(
            checks,
            rows="count(*)",
            failed=f"count_if({fail_if})",
            warned=f"count_if({warn_if})",
        )
        published_df = self.publish(name, checks)
        metrics = observation.get
        outcome = (
            "FAIL" if metrics["failed"] else "WARN" if metrics["warned"] else "PASS"
        )
        self.report(name, outcome, **metrics)
        return published_df

    def report(self, job: str, outcome: str = "PASS", **figures: Any) -> None:
        """Log and persist a job's outcome (``PASS``, ``WARN`` or ``FAIL``) and metrics."""
        level = {"PASS": logging.INFO, "WARN": logging.WARNING, "FAIL": logging.ERROR}[
            outcome
        ]
        log.log(level, "%s: %s %s", job, outcome, figures)
        self.folder.add_note(f"reports/{job}", {"outcome": outcome, **figures})

    def last_report(self, job: str) -> dict[str, Any] | None:
        return self.folder.last_note(f"reports/{job}")

    def _load(
        self, commit_info: dict[str, Any], table_dir: str, predicate: str = "true"
    ) -> DataFrame:
        path = f"{self.folder.path}/{table_dir}"
        options = FORMAT_OPTIONS[commit_info["format"]]
        df = self.spark.read.load(
            path, commit_info["format"], commit_info["schema"], **options
        )
        return df.filter(predicate).selectExpr(
            *[f"`{column}`" for column in commit_info["columns"]]
        )

    def _parts(self, table_dir: str, depth: int) -> list[str]:
        partitions = [_ROOT_PARTITION]
        for _ in range(depth):
            listings = [
                (parent, self.folder.children(_join_path(table_dir, parent)))
                for parent in partitions
            ]
            partitions = [
                _join_path(parent, name)
                for parent, names in listings
                for name in names
                if "=" in name
            ]
        return partitions

    def _move_in(self, commit_info: dict[str, Any]) -> None:
        """Apply a commit's file moves, skipping any that an interrupted run already completed."""
        name = commit_info["table"]
        draft_dir = commit_info["draft"]
        folder = self.folder
        for partition in commit_info["replaced"]:
            is_pending = partition not in commit_info["parts"] or folder.exists(
                _join_path(draft_dir, partition)
            )
            if is_pending and folder.exists(_join_path(name, partition)):
                folder.move(
                    _join_path(name, partition), _retired_path(commit_info, partition)
                )
        for partition in commit_info["parts"]:
            if folder.exists(_join_path(draft_dir, partition)):
                folder.move(
                    _join_path(draft_dir, partition), _join_path(name, partition)
                )
        for stale_dir in (
            draft_dir,
            *[
                _retired_path(commit_info, partition)
                for partition in commit_info["replaced"]
            ],
        ):
            folder.retire(stale_dir)


def repartition_by_spec(
    rows: DataFrame, partition_spec: Mapping[str, str]
) -> DataFrame:
    """Rebalance ``rows`` to colocate each table partition's rows in evenly sized tasks."""
    partition_exprs = {
        f"_level_{index}": expr for index, expr in enumerate(partition_spec.values())
    }
    return (
        rows.select("*", *named_columns(**partition_exprs))
        .hint("rebalance", *partition_exprs)
        .drop(*partition_exprs)
    )


def partition_path_expr(partition_spec: Mapping[str, str]) -> str:
    """Return SQL for a row's partition path, such as ``calendar_year=2020/hash_bucket=3``."""
    segments = [
        f"concat('{name}=', {expr})" for name, expr in partition_spec.items()
    ] or ["''"]
    return f"concat_ws('/', {', '.join(segments)})"


def get_partition_value(partition_path: str, column: str) -> str | None:
    """Return the value of ``column`` in ``partition_path``, or ``None`` if it is absent."""
    return dict(
        segment.split("=", 1) for segment in partition_path.split("/") if segment
    ).get(column)


def partition_filter_expr(
    partition_columns: Iterable[str], partitions: Iterable[str]
) -> str:
    """Return a ``read`` predicate pruning to ``partitions`` of the leading partition columns."""
    return is_in(
        partition_path_expr({column: column for column in partition_columns}),
        sorted(partitions),
    )


def _join_path(parent: str, child: str) -> str:
    return f"{parent}/{child}".strip("/")


def _retired_path(commit_info: dict[str, Any], partition: str) -> str:
    return _join_path(
        f"{_RETIRED}/{commit_info['table']}/replaced_by={commit_info['version']}",
        partition,
    )
