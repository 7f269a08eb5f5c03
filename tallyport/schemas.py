"""Declared schemas of the input and warehouse tables, as DDL."""

import re

INPUT_SCHEMAS = {
    "trade_batches": "file_id bigint, file_name string, saved_at timestamp, body string",
    "feed_responses": """
        response_id bigint, feed string, request string, combo_type string, status string,
        fetched_at timestamp, body string""",
    "trade_landing": """
        line_id bigint, staging_file string, batch_id string, period string, year string,
        month string, flow_code string, reporter_code string, partner_code string,
        partner_name string, is_aggregate_partner string, hs6 string, commodity_desc string,
        primary_value_usd string, fob_value_usd string, cif_value_usd string, net_wgt_kg string,
        qty string, source_system string, reporting_perspective string, extracted_at string,
        is_reported string, mirror_role string, hs6_original string, maps_to_hs6 string,
        hs_nomenclature string""",
    "country_codes": """
        country_code string, iso3 string, country_name string, region string, sub_region string,
        income_group string, has_fta boolean, fta_name string, tier int""",
    "annual_totals": """
        hs6 string, flow_code string, year int, ok boolean, value_usd decimal(18,3),
        cmd_desc string, fetched_at timestamp""",
    "mirror_cases": """
        case_id bigint, direction string, period string, partner_code string, hs6 string,
        api_ok boolean, vn_anchor_usd decimal(18,3), mirror_anchor_usd decimal(18,3)""",
    "probe_results": """
        test_name string, feed string, tested_at timestamp, ok string, row_count string,
        note string, url string, sample_json string""",
    "extra_trade": """
        report_id bigint, date_key int, partner_key bigint, commodity_key bigint, flow_key int,
        perspective_key int, primary_value_usd decimal(18,3)""",
}
INPUT_SCHEMAS["trade_landing_next"] = INPUT_SCHEMAS["trade_landing"]

STAR_SCHEMAS = {
    "dim_partner": """
        partner_key bigint, partner_code string, partner_name string, iso3 string,
        is_aggregate boolean, is_home boolean, region string, sub_region string,
        income_group string, has_fta boolean, fta_name string""",
    "dim_commodity": """
        commodity_key bigint, hs6 string, name_en string, commodity_group string, side string,
        code_list string, expect_kw string, old_hs6 string, split_from array<string>""",
    "dim_date": """
        date_key int, calendar_year int, quarter int, month int, granularity string,
        date_label string""",
    "dim_audit": """
        staging_file string, batch_id string, source_system string, audit_key bigint,
        extracted_at timestamp, row_count bigint""",
    "fact_trade": """
        trade_key bigint, date_key int, partner_key bigint, commodity_key bigint, flow_key int,
        perspective_key int, batch_id string, primary_value_usd decimal(18,3),
        net_wgt_kg decimal(18,3), qty decimal(18,3), fob_value_usd decimal(18,3),
        cif_value_usd decimal(18,3), hs6_reported string, reporter_code string,
        partner_code_src string, is_aggregate_partner boolean, year int, month int,
        mirror_role string, is_reported boolean""",
    "fact_tariff": """
        tariff_key bigint, date_key int, partner_key bigint, commodity_key bigint,
        tariff_type_key int, combo_code string, ad_valorem_pct decimal(9,4),
        min_rate decimal(9,4), max_rate decimal(9,4), total_lines int, mfn_lines int,
        pref_lines int, measure_label string, datatype string""",
    "fact_macro": """
        macro_key bigint, date_key int, partner_key bigint, indicator_key int,
        value decimal(18,2)""",
}

TABLE_SCHEMAS = INPUT_SCHEMAS | STAR_SCHEMAS
FACT_TABLES = ("fact_trade", "fact_tariff", "fact_macro")

# The trade fact table and its two dimensions, in the argument order that report functions expect.
TRADE_STAR_TABLES = ("fact_trade", "dim_partner", "dim_commodity")

# Foreign key from each loaded fact row to dim_audit. Null for rows that predate the first load.
AUDIT_KEY_DDL = "audit_key bigint"

# Default values for columns added to a table that lacks them. Unlisted columns default to null.
COLUMN_DEFAULTS = {"has_fta": False}

# Natural keys. The most selective column comes first, which keeps sorts cheap.
CELL_KEY = ["commodity_key", "partner_key", "date_key", "flow_key"]
NATURAL_KEYS = {
    "dim_partner": ["partner_code"],
    "dim_commodity": ["hs6"],
    "dim_date": ["date_key"],
    "dim_audit": ["batch_id", "staging_file", "source_system"],
    "fact_trade": [*CELL_KEY, "perspective_key"],
    "fact_tariff": [
        "commodity_key",
        "partner_key",
        "date_key",
        "tariff_type_key",
        "combo_code",
    ],
    "fact_macro": ["partner_key", "date_key", "indicator_key"],
}
NULLABLE_KEYS = ["source_system"]

SURROGATE_KEYS = {
    "dim_partner": "partner_key",
    "dim_commodity": "commodity_key",
    "dim_audit": "audit_key",
    "fact_trade": "trade_key",
    "fact_tariff": "tariff_key",
    "fact_macro": "macro_key",
}

TRADE_MEASURES = [
    "primary_value_usd",
    "fob_value_usd",
    "cif_value_usd",
    "net_wgt_kg",
    "qty",
]

# Business columns of the trade fact table, excluding warehouse-internal keys and source fields.
TRADE_CONTENT_COLUMNS = """
    date_key partner_key commodity_key flow_key perspective_key batch_id primary_value_usd
    net_wgt_kg qty fob_value_usd cif_value_usd hs6_reported mirror_role is_reported""".split()


def parse_column_types(ddl: str) -> dict[str, str]:
    """Parse a DDL string into a mapping of column name to type. Types must not contain spaces."""
    return dict(field.split() for field in re.split(r",\s+", ddl.strip()))
