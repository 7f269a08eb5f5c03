"""Rebuild the trade warehouse from the raw files, for recovery or independent verification."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.expressions import named_columns
from tallyport.operators.frames import empty_table
from tallyport.operators.keys import number_sparsely
from tallyport.plans import intake
from tallyport.plans.marts import store_mart
from tallyport.plans.parts import resolve_partition_spec
from tallyport.quality.constraints import constraint_checks
from tallyport.schemas import (
    NATURAL_KEYS,
    STAR_SCHEMAS,
    SURROGATE_KEYS,
    parse_column_types,
)
from tallyport.session import checkpointed, run_concurrently
from tallyport.sources.deliveries import get_file_deliveries
from tallyport.sources.trade_json import is_batch_of
from tallyport.sources.workspace import Workspace
from tallyport.staging.landing import TRADE_FILES
from tallyport.staging.rows import to_landing_rows, stage_trade
from tallyport.warehouse import dimensions
from tallyport.warehouse.facts import trade_facts, with_audit_link
from tallyport.warehouse.lookups import store_lookup
from tallyport.warehouse.trade_reports import STAGED_REASON, staged_reports


def rebuild_from_raw(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage, load and reconcile the raw trade files, then aggregate the cells by year and partner.

    Output is written to the ``rebuild`` subfolder, isolated from the live warehouse, from which
    only the product list is read. Every step overwrites its tables, so reruns are idempotent.
    """
    live_workspace = Workspace(spark, data_dir, work_dir)
    raw_files, products = live_workspace.tables("trade_batches", "dim_commodity")
    workspace = Workspace(spark, data_dir, f"{live_workspace.folder.path}/rebuild")

    batches = get_file_deliveries(raw_files).filter(is_batch_of(*TRADE_FILES))
    parsed = intake.take_deliveries(workspace, "trade", batches)
    staged = stage_trade(parsed, products).selectExpr("*", f"{STAGED_REASON} AS reason")
    workspace.write("staged_trade", staged)
    staged = workspace.read("staged_trade")
    lines = to_landing_rows(staged.filter("reason IS NULL"))
    run_concurrently(
        spark,
        partial(_write_partners, workspace, lines),
        partial(_write_commodities, workspace, lines, products),
        lambda: workspace.write("dim_date", dimensions.build_date_dimension(lines)),
        lambda: workspace.write(
            "dim_audit",
            _with_surrogate_keys(
                "dim_audit", dimensions.summarize_landed_batches(lines)
            ),
        ),
        partial(store_lookup, workspace, "dim_flow"),
        partial(store_lookup, workspace, "dim_perspective"),
        partial(intake.quarantine_unreadable, workspace, "trade", parsed),
        partial(
            workspace.write,
            "quarantine/trade_rows",
            staged.filter("reason IS NOT NULL"),
        ),
        *[
            partial(
                intake.write_staging,
                workspace,
                staging_file,
                staged.filter(f"staging_file = '{staging_file}'"),
            )
            for staging_file in TRADE_FILES
        ],
    )

    partners, commodities, audit = workspace.tables(
        "dim_partner", "dim_commodity", "dim_audit"
    )
    fact = with_audit_link(
        trade_facts(staged_reports(staged), partners, commodities), audit
    )
    partition_spec = resolve_partition_spec(
        workspace, "fact_trade", staged, "commodity_key"
    )
    workspace.write(
        "fact_trade",
        _with_surrogate_keys("fact_trade", fact, "audit_key"),
        divide_by=partition_spec,
    )
    mart, _ = run_concurrently(
        spark,
        partial(store_mart, workspace, "mart_reconciliation", by_year_only=True),
        partial(_check_constraints, workspace),
    )
    return (
        mart.groupBy("calendar_year", "partner_key", "discrepancy_level")
        .agg(
            *named_columns(
                cell_count="count(*)",
                vn_value_usd="sum(vn_value)",
                mirror_value_usd="sum(mirror_value)",
            )
        )
        .join(partners.select("partner_key", "partner_code"), "partner_key")
        .selectExpr(
            "calendar_year",
            "partner_code",
            "* EXCEPT (calendar_year, partner_code, partner_key)",
        )
    )


def _write_partners(workspace: Workspace, lines: DataFrame) -> None:
    empty_dim = empty_table(workspace.spark, STAR_SCHEMAS["dim_partner"])
    members = checkpointed(dimensions.extract_partner_members(lines))
    workspace.write("dim_partner", dimensions.merge_partners(empty_dim, members))


def _write_commodities(
    workspace: Workspace, lines: DataFrame, products: DataFrame
) -> None:
    members = checkpointed(dimensions.extract_commodity_members(lines))
    workspace.write("dim_commodity", dimensions.merge_commodities(products, members))


def _with_surrogate_keys(
    table_name: str, rows: DataFrame, *extra_columns: str
) -> DataFrame:
    keyed = number_sparsely(rows, SURROGATE_KEYS[table_name], NATURAL_KEYS[table_name])
    return keyed.selectExpr(
        *parse_column_types(STAR_SCHEMAS[table_name]), *extra_columns
    )


def _check_constraints(workspace: Workspace) -> None:
    tables = {
        name: workspace.read(name)
        for name in STAR_SCHEMAS
        if workspace.is_written(name)
    }
    checks = constraint_checks(tables, only=["fact_trade"])
    workspace.publish_checks("constraint_checks", checks, fail_if="result = 'FAIL'")
