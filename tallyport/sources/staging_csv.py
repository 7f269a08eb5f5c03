"""Column layouts, string formatting and a reader for the staging CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.periods import format_utc_timestamp
from tallyport.sources.workspace import FORMAT_OPTIONS

# Column order of the five staging files.
_TRADE_COLUMNS = """
    batch_id period year month flow_code reporter_code partner_code partner_name
    is_aggregate_partner hs6 commodity_desc primary_value_usd fob_value_usd cif_value_usd
    net_wgt_kg qty source_system reporting_perspective extracted_at"""
CSV_LAYOUTS = {
    "core": _TRADE_COLUMNS.split(),
    "bridge": f"{_TRADE_COLUMNS} hs_nomenclature maps_to_hs6".split(),
    "mirror": f"{_TRADE_COLUMNS} is_reported mirror_role hs6_original maps_to_hs6 hs_nomenclature".split(),
    "tariff": """
        combo_type reporter_code partner_code hs6 year tariff_type rate_pct measure min_rate
        max_rate total_lines pref_lines mfn_lines nomenclature datatype source_system
        extracted_at""".split(),
    "macro": """
        country_iso3 country_name indicator indicator_name year value source_system
        extracted_at""".split(),
}


def format_staging_columns(
    df: DataFrame, columns: Sequence[str], *passthrough_exprs: str
) -> DataFrame:
    """Select ``passthrough_exprs`` as is, then ``columns`` formatted as staging CSV strings."""
    dtypes = dict(df.dtypes)

    def to_string_expr(name: str) -> str:
        if dtypes[name] == "boolean":
            return f"CASE WHEN {name} THEN 'True' WHEN NOT {name} THEN 'False' END"
        return (
            format_utc_timestamp(name)
            if dtypes[name] == "timestamp"
            else f"string({name})"
        )

    return df.selectExpr(
        *passthrough_exprs, *[f"{to_string_expr(name)} AS {name}" for name in columns]
    )


def read_staging_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read quoted CSV columns by position as strings. Accepts a BOM and CRLF line endings."""
    schema = ", ".join(f"{name} string" for name in columns)
    return spark.read.load(str(path), "csv", schema, **FORMAT_OPTIONS["csv"])
