"""Incrementally maintain the product churn mart from stored product sets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyport.analytics.churn import (
    merge_product_sets,
    product_churn,
    build_product_sets,
)
from tallyport.plans.receipts import fingerprint, further_delivery, take_once
from tallyport.schemas import INPUT_SCHEMAS
from tallyport.sources.workspace import Workspace

MART = "mart_product_churn"
LOADED = "partner_products"
DELIVERED = "partner_products_delivered"


def mart_product_churn(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    delivery: str | None = None
) -> DataFrame:
    """Write the counts of traded, gained and lost products per partner, per region and overall.

    ``delivery`` is the path of additional reports and defaults to the ``extra_trade`` table. They
    are merged idempotently into the stored product sets. The fact table is read only if its files
    have changed since its product sets were stored.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    _sync_with_trade_fact(workspace)
    for path in further_delivery(workspace, delivery, "extra_trade"):
        take_once(workspace, MART, path, partial(_ingest_delivery, workspace))
    loaded_sets = workspace.read(LOADED)
    delivered_sets = (
        workspace.read(DELIVERED)
        if workspace.is_written(DELIVERED)
        else loaded_sets.limit(0)
    )
    workspace.write_changes(
        MART, product_churn(loaded_sets, delivered_sets, workspace.read("dim_partner"))
    )
    return workspace.read(MART)


def _sync_with_trade_fact(workspace: Workspace) -> None:
    fact_fingerprint = fingerprint(workspace.spark, [workspace.location("fact_trade")])
    if (
        not workspace.is_written(LOADED)
        or workspace.about(LOADED)["built_from"] != fact_fingerprint
    ):
        draft = workspace.draft(
            LOADED, build_product_sets(workspace.read("fact_trade"))
        )
        workspace.commit(draft | {"built_from": fact_fingerprint})


def _ingest_delivery(workspace: Workspace, path: str) -> None:
    product_sets = build_product_sets(
        workspace.spark.read.load(path, "parquet", INPUT_SCHEMAS["extra_trade"])
    )
    if workspace.is_written(DELIVERED):
        product_sets = merge_product_sets(workspace.read(DELIVERED), product_sets)
    workspace.write_changes(DELIVERED, product_sets)
