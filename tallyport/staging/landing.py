"""Trim and cast landing rows, which hold the raw string values from the staging files."""

from pyspark.sql import DataFrame

from tallyport.domain import MIRROR, OFFICIAL
from tallyport.functions.numbers import finite_double, number
from tallyport.functions.periods import parse_utc_timestamp
from tallyport.functions.text import parse_boolean, has_digits, trim_to_null
from tallyport.schemas import TRADE_MEASURES
from tallyport.sources.staging_csv import CSV_LAYOUTS
from tallyport.sources.tariff_xml import (
    CODE_ATTRIBUTES,
    LINE_COUNT_ATTRIBUTES,
    RATE_ATTRIBUTES,
)

TRADE_FILES = ("core", "bridge", "mirror")
LANDING_FIELDS = CSV_LAYOUTS["mirror"]

# Expressions that interpret a trimmed landing row from the home country's point of view.
IS_MIRROR_LINE = "staging_file = 'mirror'"
PERSPECTIVE_EXPR = f"IF({IS_MIRROR_LINE}, {MIRROR}, {OFFICIAL})"
COUNTERPARTY_EXPR = f"IF({IS_MIRROR_LINE}, reporter_code, partner_code)"
CURRENT_CODE_EXPR = "coalesce(maps_to_hs6, hs6)"


def trim_fields(landing: DataFrame) -> DataFrame:
    """Trim every landing field and convert empty strings to null."""
    return landing.selectExpr(
        f"* EXCEPT ({', '.join(LANDING_FIELDS)})",
        *[f"{trim_to_null(field)} AS {field}" for field in LANDING_FIELDS],
    )


def cast_fields(landing: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Cast landing fields to their types. Unparseable values become null; no rows are dropped."""
    return trim_fields(landing).selectExpr(
        "line_id",
        "staging_file",
        "batch_id",
        f"IF({has_digits('period', 6)}, try_cast(period AS INT), NULL) AS date_key",
        "flow_code",
        "reporter_code",
        "partner_code",
        "partner_name",
        f"coalesce({parse_boolean('is_aggregate_partner')}, false) AS is_aggregate_partner",
        "hs6",
        "commodity_desc",
        *[f"{number(measure)} AS {measure}" for measure in TRADE_MEASURES],
        f"{parse_utc_timestamp('extracted_at')} AS extracted_at",
        f"{parse_boolean('is_reported')} AS is_reported",
        "mirror_role",
        "hs6_original",
        "maps_to_hs6",
        *passthrough_exprs,
    )


def cast_tariffs(landing: DataFrame) -> DataFrame:
    """Cast tariff landing rows back to the staged schema."""
    return landing.selectExpr(
        f"{trim_to_null('combo_type')} AS combo_type",
        *[
            f"coalesce(trim({name}), '') AS {name}"
            for name in (*CODE_ATTRIBUTES, "datatype")
        ],
        *[f"{number(name, 'DECIMAL(9,4)')} AS {name}" for name in RATE_ATTRIBUTES],
        *[f"try_cast({name} AS INT) AS {name}" for name in LINE_COUNT_ATTRIBUTES],
        *_year_and_lineage_exprs(),
    )


def cast_macro(landing: DataFrame) -> DataFrame:
    """Cast macro landing rows back to the staged schema."""
    string_columns = ("country_iso3", "country_name", "indicator", "indicator_name")
    return landing.selectExpr(
        *[f"coalesce(trim({name}), '') AS {name}" for name in string_columns],
        f"{finite_double('value')} AS value",
        f"{number('value', 'DECIMAL(18,2)')} AS exact_value",
        *_year_and_lineage_exprs(),
    )


def _year_and_lineage_exprs() -> list[str]:
    return [
        f"IF({has_digits('trim(year)', 4)}, try_cast(year AS INT), NULL) AS year",
        "source_system",
        f"{parse_utc_timestamp('trim(extracted_at)')} AS extracted_at",
    ]
