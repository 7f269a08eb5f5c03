"""Upsert landed trade rows into the dimensions. Surrogate keys are stable; no rows are deleted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.domain import FEED_BATCHES, HOME, WORLD
from tallyport.functions.expressions import named_columns
from tallyport.functions.periods import (
    CALENDAR_YEAR,
    is_valid_period,
    month_label,
    month_of,
    quarter_of,
    parse_utc_timestamp,
    year_label,
    year_of,
)
from tallyport.functions.trade import is_country_code, is_product_code, transport_route
from tallyport.operators.frames import inline_table, union_by_name
from tallyport.operators.keys import after_stored_keys, number_in_order
from tallyport.schemas import NATURAL_KEYS
from tallyport.staging.landing import COUNTERPARTY_EXPR, CURRENT_CODE_EXPR, trim_fields
from tallyport.staging.rows import source_system

COUNTRY_ATTRIBUTES = (
    "iso3",
    "region",
    "sub_region",
    "income_group",
    "has_fta",
    "fta_name",
)

# Names come only from the home country's current (core) file; the latest period takes precedence.
_LATEST_NAME_EXPR = (
    "max_by(name, struct(period, line_id)) FILTER (WHERE name IS NOT NULL)"
)


def filter_countries(partners: DataFrame) -> DataFrame:
    """Return the partners that are countries, excluding the World aggregate."""
    return partners.filter("NOT is_aggregate")


def extract_partner_members(landing: DataFrame) -> DataFrame:
    """Return ``partner_code`` and ``fresh_name`` for the home country, World and all counterparties."""
    observations = trim_fields(landing).selectExpr(
        f"{COUNTERPARTY_EXPR} AS partner_code",
        "IF(staging_file = 'core', partner_name, NULL) AS name",
        "period",
        "line_id",
    )
    required_members = inline_table(
        landing.sparkSession, "partner_code string", [(HOME,), (WORLD,)]
    )
    return (
        union_by_name(
            observations.filter(is_country_code("partner_code")), required_members
        )
        .groupBy("partner_code")
        .agg(*named_columns(fresh_name=_LATEST_NAME_EXPR))
    )


def extract_commodity_members(landing: DataFrame) -> DataFrame:
    """Return ``hs6`` and ``fresh_name`` for every landed product, mapped to its current HS code.

    Descriptions apply to the reported code, whereas dimension members use the mapped code.
    """
    observations = trim_fields(landing).selectExpr(
        f"""inline(array(
            struct({CURRENT_CODE_EXPR} AS hs6, true AS is_member, string(NULL) AS name),
            struct(hs6, false AS is_member, IF(staging_file = 'core', commodity_desc, NULL) AS name)
        ))""",
        "period",
        "line_id",
    )
    return (
        observations.filter(
            f"(is_member OR name IS NOT NULL) AND {is_product_code('hs6')}"
        )
        .groupBy("hs6")
        .agg(*named_columns(fresh_name=_LATEST_NAME_EXPR, is_member="any(is_member)"))
        .filter("is_member")
        .drop("is_member")
    )


def build_new_members(
    members: DataFrame, existing: DataFrame, code_col: str, key_col: str
) -> DataFrame:
    """Return members not in ``existing``, with surrogate keys after its maximum, in code order."""
    new_members = members.join(existing.select(code_col), code_col, "left_anti")
    return after_stored_keys(
        number_in_order(new_members, key_col, f"left({code_col}, 3)", [code_col]),
        existing,
        key_col,
    )


def _update_names(
    existing: DataFrame, members: DataFrame, code_col: str, name_col: str
) -> DataFrame:
    return existing.join(members, code_col, "left").selectExpr(
        *[
            f"coalesce(fresh_name, {c}) AS {c}" if c == name_col else f"`{c}`"
            for c in existing.columns
        ]
    )


def merge_partners(
    existing: DataFrame, members: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    """Upsert the partner dimension: update existing names and insert new members."""
    updated = _update_names(existing, members, "partner_code", "partner_name")
    fallback_name = f"IF(partner_code = '{WORLD}', 'World', partner_code)"
    inserted = build_new_members(
        members, existing, "partner_code", "partner_key"
    ).selectExpr(
        "partner_key",
        "partner_code",
        f"coalesce(fresh_name, {fallback_name}) AS partner_name",
        f"partner_code = '{WORLD}' AS is_aggregate",
        f"partner_code = '{HOME}' AS is_home",
        "false AS has_fta",
    )
    if countries is not None:
        iso3_lookup = countries.selectExpr("country_code AS partner_code", "iso3")
        inserted = inserted.join(iso3_lookup, "partner_code", "left")
    return union_by_name(updated, inserted)


def merge_commodities(existing: DataFrame, members: DataFrame) -> DataFrame:
    """Upsert the commodity dimension and recompute its HS hierarchy and bridge columns."""
    updated = _update_names(existing, members, "hs6", "name_en")
    inserted = build_new_members(members, existing, "hs6", "commodity_key").selectExpr(
        "commodity_key", "hs6", "coalesce(fresh_name, hs6) AS name_en"
    )
    derived_cols = {
        "hs4": "left(hs6, 4)",
        "hs2": "left(hs6, 2)",
        "bridge_flag": "old_hs6 IS NOT NULL",
        "bridge_note": "concat('Includes earlier reports under ', old_hs6)",
    }
    return (
        union_by_name(updated, inserted)
        .drop(*derived_cols)
        .select("*", *named_columns(**derived_cols))
    )


def enrich_partners(partners: DataFrame, countries: DataFrame) -> DataFrame:
    """Overwrite the attributes of matched partners with the country table's values, even nulls."""
    country_lookup = countries.selectExpr(
        "country_code AS partner_code",
        "struct(* EXCEPT (has_fta), coalesce(has_fta, false) AS has_fta) AS country",
    )
    conformed_cols = {
        name: F.expr(f"IF(country IS NULL, {name}, country.{name})")
        for name in COUNTRY_ATTRIBUTES
    }
    return (
        partners.drop("tier", "transport_route")
        .join(country_lookup, "partner_code", "left")
        .withColumns(conformed_cols)
        .selectExpr(
            "* EXCEPT (country)",
            "country.tier",
            f"{transport_route('sub_region')} AS transport_route",
            "country IS NOT NULL AS matched",
        )
    )


def build_date_dimension(landing: DataFrame, *facts: DataFrame) -> DataFrame:
    """Build the date dimension from fact date keys, landed months and the core file's years."""
    month_key = "try_cast(period AS INT)"
    year_key = f"IF(staging_file = 'core', {year_of(month_key)} * 100, {month_key})"
    landing_keys = (
        trim_fields(landing)
        .filter(is_valid_period("period"))
        .selectExpr(f"explode(array({month_key}, {year_key})) AS date_key")
    )
    return with_date_attributes(
        union_by_name(
            landing_keys, *[fact.select("date_key") for fact in facts]
        ).distinct()
    )


def with_date_attributes(keys: DataFrame) -> DataFrame:
    """Add calendar attributes for ``date_key``, which identifies a month or a whole year."""
    is_year = f"{month_of('date_key')} = 0"
    return keys.selectExpr(
        "*",
        CALENDAR_YEAR,
        f"IF({is_year}, NULL, {quarter_of('date_key')}) AS quarter",
        f"nullif({month_of('date_key')}, 0) AS month",
        f"IF({is_year}, 'YEAR', 'MONTH') AS granularity",
        f"IF({is_year}, {year_label('date_key')}, {month_label('date_key')}) AS date_label",
    )


def summarize_landed_batches(landing: DataFrame) -> DataFrame:
    """Return each landed batch's row count and latest extraction time for the audit dimension."""
    return (
        trim_fields(landing)
        .filter("batch_id IS NOT NULL")
        .groupBy(*NATURAL_KEYS["dim_audit"])
        .agg(
            *named_columns(
                extracted_at=f"max({parse_utc_timestamp('extracted_at')})",
                row_count="count(*)",
            )
        )
    )


def summarize_feed_batch(staged: DataFrame, feed: str) -> DataFrame:
    """Return the single audit record covering all rows of the ``tariff`` or ``macro`` feed."""
    return staged.selectExpr(
        f"'{FEED_BATCHES[feed]}' AS batch_id",
        f"'{feed}' AS staging_file",
        f"'{source_system(feed)}' AS source_system",
        "max(extracted_at) AS extracted_at",
        "count(*) AS row_count",
    )
