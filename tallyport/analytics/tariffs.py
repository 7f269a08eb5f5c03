"""Average tariff rates and preference margins relative to the MFN rate."""

from pyspark.sql import DataFrame

from tallyport.analytics.official import official_totals
from tallyport.domain import (
    HOME_GENERAL,
    HOME_PREFERENTIAL,
    IMPORT,
    MFN,
    PREF,
    TARIFF_TYPE_CODES,
    WORLD,
)
from tallyport.functions.expressions import lookup, named_columns
from tallyport.functions.numbers import safe_divide, rounded_ratio, cast_usd
from tallyport.functions.periods import CALENDAR_YEAR
from tallyport.operators.frames import aggregate_grouping_sets
from tallyport.warehouse.dimensions import filter_countries

_RATE_TIMES_LINES = "ad_valorem_pct * total_lines"


def mean_rate(weighted_rate: str = _RATE_TIMES_LINES) -> str:
    """Build SQL averaging non-null rates weighted by tariff lines; null if there is no weight."""
    return rounded_ratio(
        f"sum({weighted_rate})", "greatest(sum(total_lines), 0)", 4, precision=18
    )


def weighted_tariff(
    tariffs: DataFrame,
    partners: DataFrame,
    commodities: DataFrame,
    combo_code: str | None = None,
) -> DataFrame:
    """Return mean rates per year and type: by partner and product group, by partner, and overall.

    Rates charged by the home country and by its export markets are pooled unless ``combo_code``
    selects one category.
    """
    rates = tariffs.filter("ad_valorem_pct IS NOT NULL")
    if combo_code is not None:
        rates = rates.filter(rates.combo_code == combo_code)
    enriched_rates = (
        rates.join(commodities, "commodity_key")
        .groupBy("partner_key", "date_key", "tariff_type_key", "commodity_group")
        .agg(
            *named_columns(
                weighted=f"sum({_RATE_TIMES_LINES})", total_lines="sum(total_lines)"
            )
        )
        .join(partners, "partner_key")
        .selectExpr("*", CALENDAR_YEAR)
    )
    partner_cols = ["partner_name", "has_fta", "fta_name"]
    grouping_sets = {
        0: ["calendar_year", "tariff_type_key", *partner_cols, "commodity_group"],
        1: ["calendar_year", "tariff_type_key", *partner_cols],
        3: ["calendar_year", "tariff_type_key"],
    }
    measures = {
        "weighted_avg_tariff_pct": mean_rate("weighted"),
        "total_tariff_lines": "sum(total_lines)",
    }
    return aggregate_grouping_sets(
        enriched_rates, "gs_level", grouping_sets, **measures
    ).selectExpr(
        "calendar_year",
        *partner_cols,
        "commodity_group",
        f"{lookup('tariff_type_key', TARIFF_TYPE_CODES)} AS tariff_type",
        *measures,
        "gs_level",
    )


def _preference_margins(tariffs: DataFrame, partners: DataFrame) -> DataFrame:
    """Join the home country's preferential rates to its MFN rates, which are stored under World."""

    def filter_rates(combo_code: str, tariff_type_key: int) -> DataFrame:
        return tariffs.filter(
            f"combo_code = '{combo_code}' AND tariff_type_key = {tariff_type_key}"
            " AND ad_valorem_pct IS NOT NULL"
        )

    mfn_rates = (
        filter_rates(HOME_GENERAL, MFN)
        .join(partners.filter(f"partner_code = '{WORLD}'"), "partner_key", "left_semi")
        .selectExpr("commodity_key", "date_key", "ad_valorem_pct AS mfn_pct")
    )
    return (
        filter_rates(HOME_PREFERENTIAL, PREF)
        .join(mfn_rates, ["commodity_key", "date_key"])
        .selectExpr(
            CALENDAR_YEAR,
            "partner_key",
            "commodity_key",
            "mfn_pct",
            "ad_valorem_pct AS pref_pct",
            "mfn_pct - ad_valorem_pct AS gap_pct",
        )
    )


def tariff_gap(
    tariffs: DataFrame, partners: DataFrame, commodities: DataFrame
) -> DataFrame:
    """Return the MFN minus the preferential rate per year, partner and product that has both."""
    return (
        _preference_margins(tariffs, partners)
        .join(partners, "partner_key")
        .join(commodities, "commodity_key")
        .selectExpr(
            "calendar_year",
            "partner_code",
            "partner_name",
            "hs6",
            "mfn_pct",
            "pref_pct",
            "gap_pct",
        )
    )


def tariff_margin_value(
    trade: DataFrame, tariffs: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return the duty saved per year and partner, assuming full preference utilization."""
    imports = official_totals(
        trade.filter(f"flow_key = {IMPORT}"),
        "commodity_key",
        "partner_key",
        CALENDAR_YEAR,
    )
    # A sum of 12 monthly values fits precision 20; any wider and multiplying loses a decimal place.
    weighted_margin = "sum(CAST(total AS DECIMAL(20,3)) * coalesce(gap_pct, 0.0))"
    covered_imports = "sum(IF(gap_pct IS NULL, 0, total))"
    return (
        imports.join(
            _preference_margins(tariffs, partners),
            ["commodity_key", "partner_key", "calendar_year"],
            "left",
        )
        .groupBy("calendar_year", "partner_key")
        .agg(
            *named_columns(
                import_usd=cast_usd("sum(total)"),
                covered_import_usd=cast_usd(covered_imports),
                margin_value_usd=f"CAST(round({weighted_margin}) * 0.01 AS DECIMAL(28,2))",
                weighted_margin_pct=safe_divide(weighted_margin, covered_imports),
            )
        )
        .join(filter_countries(partners).select("partner_key"), "partner_key")
        .selectExpr("calendar_year", "* EXCEPT (calendar_year)")
    )
