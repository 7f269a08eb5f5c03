"""Incrementally update reconciliation results as official and mirror reports arrive in any order."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.expressions import named_columns
from tallyport.functions.trade import IS_MIRROR, IS_OFFICIAL, discrepancy_level
from tallyport.reconcile.cells import exclude_world_totals
from tallyport.sources.workspace import Workspace
from tallyport.streaming.arrivals import consume_new_files, merge_arrival
from tallyport.warehouse.trade_reports import landed_reports

TABLE = "live_reconciliation"

_CELL_KEY = ["hs6", "partner_code", "date_key", "flow_code"]


def stream_reconciliation(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    files_per_arrival: int | None = None,
) -> DataFrame:
    """Update discrepancy levels from the rows landed since the last run and return all cells."""
    workspace = Workspace(spark, data_dir, work_dir)
    consume_new_files(
        workspace, TABLE, "trade_landing", apply_arrival, force, files_per_arrival
    )
    return workspace.read(TABLE).selectExpr(
        "date_key",
        "partner_code",
        "hs6",
        "flow_code",
        "home.value AS vn_value",
        "mirror.value AS mirror_value",
        "discrepancy_level",
    )


def apply_arrival(workspace: Workspace, lines: DataFrame, arrival: int) -> None:
    """Merge one micro-batch into the reconciliation table. The ``arrival`` number is unused."""
    report_expr = "struct(precedence, primary_value_usd AS value)"
    sides = exclude_world_totals(landed_reports(lines)).selectExpr(
        "hs6",
        "partner_code",
        "date_key",
        f"IF({IS_MIRROR}, IF(flow_code = 'X', 'M', 'X'), flow_code) AS flow_code",
        f"IF({IS_OFFICIAL}, {report_expr}, NULL) AS home",
        f"IF({IS_MIRROR}, {report_expr}, NULL) AS mirror",
    )
    merge_arrival(workspace, TABLE, sides, _grade_cells)


def _grade_cells(sides: DataFrame) -> DataFrame:
    return (
        sides.groupBy(*_CELL_KEY)
        .agg(*named_columns(home="max(home)", mirror="max(mirror)"))
        .selectExpr(
            "*",
            f"{discrepancy_level('home.value', 'mirror.value')} AS discrepancy_level",
        )
    )
