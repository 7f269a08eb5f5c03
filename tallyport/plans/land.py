"""Load staging CSV files into string-typed landing tables, one row per line, for the next load."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.expressions import named_columns
from tallyport.operators.frames import conform_to_schema, union_by_name
from tallyport.plans import extract
from tallyport.schemas import INPUT_SCHEMAS
from tallyport.session import run_concurrently
from tallyport.sources.staging_csv import (
    CSV_LAYOUTS,
    format_staging_columns,
    read_staging_csv,
)
from tallyport.sources.workspace import Workspace
from tallyport.staging.landing import LANDING_FIELDS, TRADE_FILES, cast_fields

_LINE_COUNT_EXPRS = {file: f"count_if(staging_file = '{file}')" for file in TRADE_FILES}
_FEED_FILES = ("tariff", "macro")
_EXTRACTS = (
    extract.extract_home_trade,
    extract.extract_bridge_trade,
    extract.extract_mirror_trade,
    extract.extract_tariffs,
    extract.extract_macro,
)


class LineCountMismatchError(RuntimeError):
    """Raised when a staging file's landed line count differs from the count written."""


def land_staging_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Round-trip the delivered trade lines through CSV, verify line counts and cast the fields."""
    workspace = Workspace(spark, data_dir, work_dir)
    lines = format_staging_columns(
        workspace.input("trade_landing"), ["line_id", "staging_file", *LANDING_FIELDS]
    )
    written = workspace.write(
        "staging/handover",
        lines,
        "csv",
        divide_by="staging_file",
        figures=_LINE_COUNT_EXPRS,
    )
    landed_df = conform_to_schema(
        workspace.read("staging/handover"), INPUT_SCHEMAS["trade_landing"], {}
    )
    draft = workspace.draft("trade_landing", landed_df, figures=_LINE_COUNT_EXPRS)
    _commit_if_complete(workspace, [draft], written)
    return cast_fields(workspace.read("trade_landing"))


def land_extracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the five extracts and land their files, verifying staged against landed line counts."""
    workspace = Workspace(spark, data_dir, work_dir)
    work_dir = workspace.folder.path
    run_concurrently(
        spark, *[partial(job, spark, data_dir, work_dir) for job in _EXTRACTS]
    )
    written = {
        file: workspace.last_report(f"staging_{file}")["rows"] for file in CSV_LAYOUTS
    }
    paths = {file: workspace.location(f"staging/{file}") for file in CSV_LAYOUTS}
    return land_csv_files(spark, data_dir, work_dir, **paths, expected=written)


def land_csv_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    core: str,
    bridge: str,
    mirror: str,
    tariff: str,
    macro: str,
    expected: Mapping[str, int] | None = None,
) -> DataFrame:
    """Land five staging files from the given paths and return each one's row count and year range.

    ``expected`` gives the required line count for some or all of the files. Line ids are assigned
    directly on the scan, so they preserve file order and are deterministic across task retries.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    staging_dfs = {
        file: read_staging_csv(spark, path, columns).selectExpr(
            f"'{file}' AS staging_file", "*"
        )
        for (file, columns), path in zip(
            CSV_LAYOUTS.items(), (core, bridge, mirror, tariff, macro)
        )
    }
    trade_df = union_by_name(*[staging_dfs[file] for file in TRADE_FILES]).selectExpr(
        "monotonically_increasing_id() AS line_id", "staging_file", *LANDING_FIELDS
    )
    drafts = run_concurrently(
        spark,
        partial(workspace.draft, "trade_landing", trade_df, figures=_LINE_COUNT_EXPRS),
        *[
            partial(
                workspace.draft,
                f"{file}_landing",
                staging_dfs[file],
                figures={file: "count(*)"},
            )
            for file in _FEED_FILES
        ],
    )
    _commit_if_complete(workspace, drafts, expected or {})
    tables = workspace.tables(*[f"{name}_landing" for name in ("trade", *_FEED_FILES)])
    return (
        union_by_name(*tables)
        .selectExpr("staging_file", "try_cast(year AS INT) AS year")
        .groupBy("staging_file")
        .agg(
            *named_columns(
                row_count="count(*)", first_year="min(year)", last_year="max(year)"
            )
        )
    )


def _commit_if_complete(
    workspace: Workspace, drafts: Sequence[dict], written: Mapping[str, int]
) -> None:
    """Commit the drafts if line counts match; otherwise raise and keep the current tables."""
    landed = {
        file: line_count
        for draft in drafts
        for file, line_count in draft["figures"].items()
    }
    is_complete = written.items() <= landed.items()
    workspace.report(
        "landing", "PASS" if is_complete else "FAIL", written=written, landed=landed
    )
    if not is_complete:
        for draft in drafts:
            workspace.folder.retire(draft["draft"])
        raise LineCountMismatchError(f"Wrote {written} but landed {landed}")
    for draft in drafts:
        workspace.commit(draft)
