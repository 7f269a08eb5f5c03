"""Maintain the partner history dimension (SCD Type 2) and join facts to it as of their date."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators.intervals import join_as_of, find_interval_violations
from tallyport.plans.receipts import further_delivery, take_once
from tallyport.schemas import INPUT_SCHEMAS
from tallyport.sources.workspace import Workspace
from tallyport.warehouse import history

HISTORY = "dim_partner_history"
NAMES = "partner_name_observations"


def partner_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    delivery: str | None = None
) -> DataFrame:
    """Update the partner history and return each version with its official trade totals.

    Names are read from ``trade_landing`` and then from the landed lines at the path ``delivery``,
    which defaults to ``trade_landing_next``. A late-arriving delivery splits or merges the stored
    versions, and replaying one is a no-op. Overlaps and gaps are reported as a failure.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    versions = update_history(workspace, delivery)
    violations = find_interval_violations(
        versions, "partner_key", *history.HISTORY_SPAN
    )
    workspace.publish_checks("partner_history", violations, fail_if="true")
    return history.with_trade_totals(versions, workspace.read("fact_trade"))


def facts_as_of(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    fact: str = "fact_trade"
) -> DataFrame:
    """Join each fact row to its partner's name and status as of the row's month.

    Annual facts use the January version. Rows outside the history's date range, or with an unknown
    partner, get nulls. The history is built first if it does not exist.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    history_exists = workspace.is_written(HISTORY)
    versions = workspace.read(HISTORY) if history_exists else update_history(workspace)
    return join_as_of(workspace.read(fact), versions, "partner_key")


def update_history(workspace: Workspace, delivery: str | None = None) -> DataFrame:
    """Ingest new deliveries, apply partner and tariff changes, and return the versions."""
    paths = [workspace.location("trade_landing")]
    paths += further_delivery(workspace, delivery, "trade_landing_next")
    ingested = [
        take_once(workspace, HISTORY, path, partial(_ingest_delivery, workspace))
        for path in paths
    ]
    if not any(ingested):
        _write_versions(workspace)
    return workspace.read(HISTORY)


def _ingest_delivery(workspace: Workspace, path: str) -> None:
    lines = workspace.spark.read.load(path, "parquet", INPUT_SCHEMAS["trade_landing"])
    names = history.extract_observed_names(lines)
    if workspace.is_written(NAMES):
        names = history.merge_names(workspace.read(NAMES), names)
    workspace.write_changes(NAMES, names)
    _write_versions(workspace)


def _write_versions(workspace: Workspace) -> None:
    partners, names = workspace.tables("dim_partner", NAMES)
    tariffs = workspace.read_or_empty("fact_tariff")
    workspace.write_changes(
        HISTORY, history.build_partner_versions(partners, names, tariffs)
    )
