"""A common schema for saved files and feed responses.

A *delivery* is one received version of a named document, with the columns ``delivery_id``,
``name``, ``received_at`` and ``body``. The latest delivery for a name supersedes earlier ones.

Every parser converts deliveries to *parsed rows*, one per record. A delivery with no records
yields a single row with a null ``record_no``, so every delivery is accounted for. In addition to
the record's fields, a parsed row has ``delivery_id``, ``name``, ``received_at``, ``status``
(``OK``, ``NO_DATA``, ``FAIL`` or ``UNREADABLE``), ``unreadable_body`` and ``is_staged``.
"""

from pyspark.sql import DataFrame

from tallyport.functions.expressions import literal, named_columns
from tallyport.operators.layout import filter_by_ids


def get_file_deliveries(trade_batches: DataFrame) -> DataFrame:
    return trade_batches.selectExpr(
        "file_id AS delivery_id", "file_name AS name", "saved_at AS received_at", "body"
    )


def get_feed_deliveries(feed_responses: DataFrame, feed: str) -> DataFrame:
    """Return ``tariff`` or ``macro`` feed responses as deliveries, with status and request type."""
    return feed_responses.filter(f"feed = {literal(feed)}").selectExpr(
        "response_id AS delivery_id",
        "request AS name",
        "fetched_at AS received_at",
        "body",
        "status",
        "combo_type",
    )


def get_latest_delivery_ids(deliveries: DataFrame) -> DataFrame:
    """Return the latest ``received_at`` and ``delivery_id`` per name, without reading ``body``."""
    latest_agg = named_columns(newest="max(struct(received_at, delivery_id))")
    return deliveries.groupBy("name").agg(*latest_agg).select("name", "newest.*")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each name."""
    return filter_by_ids(deliveries, get_latest_delivery_ids(deliveries), "delivery_id")
