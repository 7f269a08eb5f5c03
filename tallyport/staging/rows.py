"""Build staged rows by enriching parsed records with the columns their staging file requires."""

from pyspark.sql import DataFrame

from tallyport.domain import CUTOVER_YEAR, MIRROR, OFFICIAL, PERSPECTIVE_CODES, WORLD
from tallyport.functions.expressions import case_when
from tallyport.functions.periods import period_year
from tallyport.sources.deliveries import get_feed_deliveries, get_latest_deliveries
from tallyport.sources.macro_json import parse_macro
from tallyport.sources.staging_csv import CSV_LAYOUTS, format_staging_columns
from tallyport.sources.tariff_xml import parse_tariffs
from tallyport.staging.bridge import with_successor
from tallyport.staging.landing import IS_MIRROR_LINE

# A partner's import of a product on the home country's export list mirrors a home-country
# export, and vice versa.
MIRROR_ROLE_RULES = {
    "flow_code = 'M' AND side IN ('EXPORT', 'BOTH')": "RECON_VN_EXPORT",
    "flow_code = 'X' AND side IN ('IMPORT', 'BOTH')": "RECON_VN_IMPORT",
}
DEFAULT_ROLE = "INFO_EXTRA"


def stage_trade(
    parsed_df: DataFrame,
    commodities: DataFrame | None = None,
    cutover_year: int = CUTOVER_YEAR,
) -> DataFrame:
    """Stage core, bridge and mirror trade rows. Only bridge and mirror rows need ``commodities``.

    Bridge rows, and mirror rows from batches before the cutover, use the old HS nomenclature.
    They keep their reported code and store its successor in ``maps_to_hs6``.
    """
    staged_df = parsed_df.filter("is_staged")
    is_old_nomenclature = f"(staging_file = 'bridge' OR ({IS_MIRROR_LINE} AND batch_year < {cutover_year}))"
    if commodities is None:
        mapped_df = staged_df.selectExpr(
            "*", "'' AS maps_to_hs6", "string(NULL) AS side"
        )
    else:
        mapped_df = (
            with_successor(staged_df, commodities)
            .selectExpr(
                "* EXCEPT (successor)",
                f"IF({is_old_nomenclature}, coalesce(successor, ''), '') AS maps_to_hs6",
                "coalesce(nullif(maps_to_hs6, ''), hs6) AS final_hs6",
            )
            .join(
                commodities.selectExpr("hs6 AS final_hs6", "side"), "final_hs6", "left"
            )
            .drop("final_hs6")
        )
    perspective_expr = case_when(
        {IS_MIRROR_LINE: PERSPECTIVE_CODES[MIRROR]}, PERSPECTIVE_CODES[OFFICIAL]
    )
    return mapped_df.selectExpr(
        "* EXCEPT (side)",
        "try_cast(period AS INT) AS date_key",
        f"{period_year('period')} AS year",
        "try_cast(substr(period, 5) AS INT) AS month",
        f"partner_code = '{WORLD}' AS is_aggregate_partner",
        f"{perspective_expr} AS reporting_perspective",
        f"IF({IS_MIRROR_LINE}, {case_when(MIRROR_ROLE_RULES, DEFAULT_ROLE)}, NULL) AS mirror_role",
        f"IF({IS_MIRROR_LINE}, hs6, NULL) AS hs6_original",
        f"IF({is_old_nomenclature}, 'HS2017', 'HS2022') AS hs_nomenclature",
        *_lineage_exprs("trade"),
    )


def stage_feed_responses(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Filter parsed ``tariff`` or ``macro`` rows on ``is_staged`` and add lineage columns."""
    return parsed_df.filter("is_staged").selectExpr("*", *_lineage_exprs(feed))


def stage_tariffs(feed_responses: DataFrame) -> DataFrame:
    """Parse and stage the latest response to each tariff request."""
    latest_responses = get_latest_deliveries(
        get_feed_deliveries(feed_responses, "tariff")
    )
    return stage_feed_responses(parse_tariffs(latest_responses), "tariff")


def stage_macro(feed_responses: DataFrame) -> DataFrame:
    """Parse and stage the latest response to each macro request."""
    latest_responses = get_latest_deliveries(
        get_feed_deliveries(feed_responses, "macro")
    )
    return stage_feed_responses(parse_macro(latest_responses), "macro")


def to_landing_rows(staged_df: DataFrame) -> DataFrame:
    """Convert staged trade rows to landing rows. The ``line_id`` struct sorts in arrival order."""
    line_id_expr = "struct(received_at, delivery_id, record_no) AS line_id"
    return format_staging_columns(
        staged_df, CSV_LAYOUTS["mirror"], line_id_expr, "staging_file"
    )


def source_system(feed: str) -> str:
    return f"{feed} feed"


def _lineage_exprs(feed: str) -> list[str]:
    """Return lineage expressions. Using fetch time, not current time, keeps reruns reproducible."""
    return [f"'{source_system(feed)}' AS source_system", "received_at AS extracted_at"]
