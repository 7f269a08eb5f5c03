"""Monthly SCD Type 2 history of partner names and preferential status.

The partner dimension is overwritten in place (SCD Type 1), so it shows current attributes for all
years. The history stores them as effective-dated versions instead. Late-arriving data for a past
month is valid only until the next observed month, so the observations are also stored, one per
partner and month.
"""

from pyspark.sql import DataFrame

from tallyport.analytics.official import official_totals
from tallyport.domain import FIRST_YEAR, GAP_YEAR, HOME_PREFERENTIAL, PREF
from tallyport.functions.expressions import named_columns
from tallyport.functions.numbers import cast_usd
from tallyport.functions.periods import is_valid_period, year_of
from tallyport.functions.text import trim_to_null
from tallyport.operators.frames import union_by_name
from tallyport.operators.intervals import join_as_of, build_version_intervals
from tallyport.operators.upsert import upsert

HISTORY_SPAN = (FIRST_YEAR * 100 + 1, GAP_YEAR * 100 + 12)
_OBSERVATION_KEY = ["partner_code", "date_key"]


def extract_observed_names(landing: DataFrame) -> DataFrame:
    """Return the last name in a delivery's core rows for each partner code and month."""
    trimmed_cols = {
        name: trim_to_null(name) for name in ("period", "partner_code", "partner_name")
    }
    return (
        landing.filter("staging_file = 'core'")
        .select("line_id", *named_columns(**trimmed_cols))
        .filter(
            f"{is_valid_period('period')} AND partner_code IS NOT NULL AND partner_name IS NOT NULL"
        )
        .groupBy("partner_code", *named_columns(date_key="int(period)"))
        .agg(*named_columns(partner_name="max_by(partner_name, line_id)"))
    )


def merge_names(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert name observations by partner and month; incoming rows take precedence."""
    return upsert(existing, incoming, _OBSERVATION_KEY).drop("change")


def build_partner_versions(
    partners: DataFrame,
    names: DataFrame,
    tariffs: DataFrame,
    month_range: tuple[int, int] = HISTORY_SPAN,
) -> DataFrame:
    """Build partner versions over ``month_range``. Reverting to an old name starts a new version.

    A partner with no observed name falls back to its name in the dimension. A partner is
    ``preferential`` from January of the first year in which the home country has a preferential
    rate for it, regardless of the rate's value.
    """
    preferential_starts = (
        tariffs.filter(
            f"combo_code = '{HOME_PREFERENTIAL}' AND tariff_type_key = {PREF}"
        )
        .groupBy("partner_key")
        .agg(
            *named_columns(
                date_key=f"{year_of('min(date_key)')} * 100 + 1", preferential="true"
            )
        )
        .join(partners, "partner_key", "left_semi")
    )
    observations = union_by_name(
        names.join(partners.select("partner_code", "partner_key"), "partner_code"),
        partners.selectExpr("partner_key", "0 AS date_key", "false AS preferential"),
        preferential_starts,
    )
    versions = build_version_intervals(
        observations, "partner_key", ["partner_name", "preferential"], *month_range
    )
    current_names = partners.selectExpr("partner_key", "partner_name AS todays_name")
    return (
        versions.join(current_names, "partner_key")
        .withColumn(
            "partner_name",
            *named_columns(partner_name="coalesce(partner_name, todays_name)"),
        )
        .drop("todays_name")
    )


def with_trade_totals(versions: DataFrame, trade: DataFrame) -> DataFrame:
    """Add the count and total value of official reports within each version's validity interval."""
    monthly_totals = official_totals(trade, "partner_key", "date_key")
    version_totals = (
        join_as_of(monthly_totals, versions, "partner_key")
        .groupBy("partner_key", "version")
        .agg(*named_columns(records="sum(records)", total="sum(total)"))
    )
    return versions.join(version_totals, ["partner_key", "version"], "left").selectExpr(
        *versions.columns,
        "coalesce(records, 0) AS record_count",
        f"{cast_usd('coalesce(total, 0)')} AS total_value_usd",
    )
