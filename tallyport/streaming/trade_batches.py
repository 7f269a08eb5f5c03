"""Incremental ingestion of raw trade batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators.frames import union_by_name
from tallyport.operators.layout import repartition_if_small
from tallyport.operators.winners import greatest_per_key
from tallyport.session import checkpointed, run_concurrently
from tallyport.sources.deliveries import get_file_deliveries
from tallyport.sources.trade_json import is_batch_of, parse_batches
from tallyport.sources.workspace import Workspace
from tallyport.staging.landing import TRADE_FILES
from tallyport.staging.rows import stage_trade
from tallyport.streaming.arrivals import consume_new_files, merge_arrival
from tallyport.warehouse.trade_reports import REPORT_KEY, STAGED_REASON, staged_reports

TABLE = "live_trade"
QUARANTINE_TABLE = "quarantine/live_trade"


def stream_trade_batches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    files_per_arrival: int | None = None,
) -> DataFrame:
    """Upsert every trade batch that arrived since the last run, and return the whole table."""
    workspace = Workspace(spark, data_dir, work_dir)
    consume_new_files(
        workspace, TABLE, "trade_batches", apply_arrival, force, files_per_arrival
    )
    return workspace.read(TABLE).selectExpr(
        "perspective_key",
        "date_key",
        "partner_code",
        "hs6",
        "flow_code",
        "hs6_reported",
        "primary_value_usd",
        "net_wgt_kg",
        "qty",
        "is_reported",
        "batch_id",
        "precedence.delivery_id AS file_id",
    )


def apply_arrival(workspace: Workspace, files: DataFrame, arrival: int) -> None:
    """Merge one micro-batch into the table. A retry overwrites its quarantine partition."""
    batches = repartition_if_small(
        get_file_deliveries(files).filter(is_batch_of(*TRADE_FILES)), "delivery_id"
    )
    parsed = checkpointed(parse_batches(batches))
    staged = stage_trade(parsed, workspace.read("dim_commodity"))
    valid = staged_reports(staged).filter("reason IS NULL").drop("reason")
    rejected = union_by_name(
        staged.selectExpr("*", f"{STAGED_REASON} AS reason").filter(
            "reason IS NOT NULL"
        ),
        parsed.filter("status = 'UNREADABLE'").selectExpr("*", "status AS reason"),
    )
    deduplicate = partial(greatest_per_key, keys=REPORT_KEY, order=["precedence"])
    run_concurrently(
        workspace.spark,
        partial(merge_arrival, workspace, TABLE, valid, deduplicate),
        lambda: workspace.write(
            QUARANTINE_TABLE,
            rejected.selectExpr("*", f"{arrival} AS arrival"),
            divide_by="arrival",
            keep_other_parts=arrival > 0,
        ),
    )
