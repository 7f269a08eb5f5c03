"""Fetch planning queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.domain import TARIFF_ANCHORS
from tallyport.sources.workspace import read_tables
from tallyport.staging import pending


def plan_pending_batches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False
) -> DataFrame:
    """Return the home-country trade batches, flagging those to fetch. ``force`` flags them all."""
    tables = read_tables(spark, data_dir, work_dir, "dim_commodity", "trade_batches")
    return pending.plan_home_batches(*tables, force=force)


def plan_tariff_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    with_anchors: bool = False
) -> DataFrame:
    """Return all tariff requests in the product and market scope, flagging those to fetch.

    ``with_anchors`` adds the reference rates used to validate the feed, if not already in scope.
    """
    table_names = ("dim_commodity", "country_codes", "feed_responses")
    anchors = TARIFF_ANCHORS if with_anchors else ()
    return pending.tariff_requests(
        *read_tables(spark, data_dir, work_dir, *table_names), anchors
    )
