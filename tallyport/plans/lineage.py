"""Trace fact rows to their source batches using the audit key stored by each load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyport.domain import FEED_BATCHES
from tallyport.functions.expressions import named_columns, is_in
from tallyport.functions.text import trim_to_null
from tallyport.operators.frames import union_by_name
from tallyport.plans.refresh import run_stages
from tallyport.quality.constraints import link_checks
from tallyport.schemas import FACT_TABLES, NATURAL_KEYS, SURROGATE_KEYS
from tallyport.sources.workspace import Workspace
from tallyport.warehouse.trade_reports import vet_lines

_QUARANTINE_TABLE = "quarantine/trade_lines"


def trace_lineage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile staged row counts with fact row counts per fact table and batch.

    Delivered files are loaded first if they have not been already. Each staged row is counted as
    rejected, loaded, or superseded by a higher-priority row for the same fact. Fact rows that the
    staged rows do not account for are counted as ``earlier_rows``. Orphaned audit keys are
    reported as a failure.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    prior_quarantine_version = workspace.about(_QUARANTINE_TABLE)["version"]
    run_stages(workspace, loads_only=True)
    tables = {name: workspace.load_target(name) for name in (*FACT_TABLES, "dim_audit")}
    workspace.publish_checks(
        "link_checks", link_checks(tables), fail_if="result = 'FAIL'"
    )

    lines = workspace.read("trade_landing")
    # A quarantine table written before this run may belong to an incremental delivery.
    is_fresh = workspace.about(_QUARANTINE_TABLE)["version"] > prior_quarantine_version
    validated_df = workspace.read(_QUARANTINE_TABLE) if is_fresh else vet_lines(lines)
    key_exprs = [
        "'fact_trade' AS fact_table",
        f"{trim_to_null('batch_id')} AS batch_id",
    ]
    count_dfs = [
        lines.selectExpr(*key_exprs, "1L AS staged"),
        validated_df.filter("reason IS NOT NULL").selectExpr(
            *key_exprs, "1 AS rejected"
        ),
    ]
    for feed, batch_id in FEED_BATCHES.items():
        key_exprs = [f"'fact_{feed}' AS fact_table", f"'{batch_id}' AS batch_id"]
        audit_df = tables["dim_audit"].filter(f"staging_file = '{feed}'")
        rejected_df = workspace.read(f"quarantine/{feed}_rows")
        count_dfs.append(audit_df.selectExpr(*key_exprs, "row_count AS staged"))
        count_dfs.append(rejected_df.selectExpr(*key_exprs, "1 AS rejected"))
    count_dfs += [
        _count_facts_by_audit_link(name, tables[name], tables["dim_audit"])
        for name in FACT_TABLES
    ]
    return (
        union_by_name(*count_dfs)
        .groupBy("fact_table", "batch_id")
        .agg(
            *named_columns(
                staged_rows="coalesce(sum(staged), 0)",
                rejected_rows="coalesce(sum(rejected), 0)",
                linked_rows="coalesce(sum(linked), 0)",
                fact_rows="coalesce(sum(facts), 0)",
                first_date_key="min(first_date_key)",
                last_date_key="max(last_date_key)",
            )
        )
        # A redelivered batch can have more fact rows than it currently has staged rows.
        .selectExpr(
            "*", "least(linked_rows, staged_rows - rejected_rows) AS loaded_rows"
        )
        .selectExpr(
            "fact_table",
            "batch_id",
            "staged_rows",
            "rejected_rows",
            "staged_rows - rejected_rows - loaded_rows AS superseded_rows",
            "loaded_rows",
            "fact_rows - loaded_rows AS earlier_rows",
            "fact_rows",
            "first_date_key",
            "last_date_key",
        )
    )


def fact_lineage(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    fact: str,
    keys: Sequence[int | str] | None = None,
) -> DataFrame:
    """Return the batch, source, staging file and extraction time for the rows of a fact table.

    ``keys`` filters by surrogate key; by default all rows are returned. Rows that predate the first
    load have no ``audit_key``, so their only lineage is their stored batch id, if any.
    """
    if fact not in FACT_TABLES:
        raise ValueError(f"fact must be one of {list(FACT_TABLES)}")
    lineage_df = _join_audit(Workspace(spark, data_dir, work_dir), fact)
    surrogate_key = SURROGATE_KEYS[fact]
    return (
        lineage_df
        if keys is None
        else lineage_df.filter(is_in(surrogate_key, map(int, keys)))
    )


def _count_facts_by_audit_link(
    table_name: str, facts: DataFrame, audit_df: DataFrame
) -> DataFrame:
    """Count fact rows per audit key first, so only the aggregate is joined to the audit table."""
    return (
        facts.groupBy(
            "audit_key", *named_columns(stored_batch=_stored_batch_expr(table_name))
        )
        .agg(
            *named_columns(
                linked="count(audit_key)",
                facts="count(date_key)",
                first_date_key="min(date_key)",
                last_date_key="max(date_key)",
            )
        )
        .join(audit_df.select("audit_key", "batch_id"), "audit_key", "left")
        .selectExpr(
            f"'{table_name}' AS fact_table",
            "coalesce(batch_id, stored_batch) AS batch_id",
            "* EXCEPT (audit_key, batch_id, stored_batch)",
        )
    )


def _stored_batch_expr(table_name: str) -> str:
    return "batch_id" if table_name == "fact_trade" else "string(NULL)"


def _join_audit(workspace: Workspace, table_name: str) -> DataFrame:
    key_cols = [SURROGATE_KEYS[table_name], *NATURAL_KEYS[table_name]]
    return (
        workspace.load_target(table_name)
        .selectExpr(
            *key_cols, "audit_key", f"{_stored_batch_expr(table_name)} AS stored_batch"
        )
        .join(workspace.read_or_empty("dim_audit"), "audit_key", "left")
        .selectExpr(
            f"'{table_name}' AS fact_table",
            *key_cols,
            "audit_key",
            "coalesce(batch_id, stored_batch) AS batch_id",
            "source_system",
            "staging_file",
            "extracted_at",
        )
    )
