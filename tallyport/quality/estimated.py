"""Metrics on the share of trade data estimated by the feed rather than reported by a country."""

from pyspark.sql import DataFrame

from tallyport.domain import WORLD
from tallyport.functions.expressions import case_when, named_columns
from tallyport.functions.numbers import percent
from tallyport.functions.text import parse_boolean, trim_to_null
from tallyport.operators.frames import inline_table, union_by_name
from tallyport.sources.deliveries import get_file_deliveries, get_latest_deliveries
from tallyport.sources.trade_json import parse_any_envelope
from tallyport.staging.landing import IS_MIRROR_LINE, trim_fields
from tallyport.staging.rows import DEFAULT_ROLE

# Flag estimates above this percentage of bilateral records, as dropping them loses too much data.
FLAG_ABOVE_PCT = 30
# Filter estimates above this percentage of mirror reconciliation rows, as they outweigh reports.
FILTER_ABOVE_PCT = 50


def count_raw_estimates(trade_batches: DataFrame) -> DataFrame:
    """Count records and estimates by partner kind and reporter, with subtotals per partner kind.

    A grand total row, with a null ``partner_kind``, counts ``read_files`` and ``unreadable_files``.
    """
    files = get_latest_deliveries(
        get_file_deliveries(trade_batches).filter("NOT startswith(name, 'manifest')")
    )
    partner_kind = case_when(
        {
            "NOT is_record": None,
            f"{trim_to_null('partner_code')} <> '{WORLD}'": "BILATERAL",
        },
        "WORLD",
    )
    return (
        parse_any_envelope(files)
        .selectExpr(
            "* EXCEPT (reporter_code)",
            f"{partner_kind} AS partner_kind",
            "coalesce(nullif(reporter_code, ''), '?') AS reporter_code",
        )
        .rollup("partner_kind", "reporter_code")
        .agg(
            *named_columns(
                record_count="count(*)",
                estimated_count="count_if(is_estimate)",
                pct_estimated=percent("count_if(is_estimate)", "count(*)", precision=5),
                read_files="count_if(opens_file AND is_readable)",
                unreadable_files="count_if(NOT is_readable)",
                is_overall="grouping(partner_kind) = 1",
            )
        )
        .filter("partner_kind IS NOT NULL OR is_overall")
        .drop("is_overall")
    )


def raw_summary_exprs() -> dict[str, str]:
    """Return aggregates over ``count_raw_estimates``: file counts and advice on estimates."""
    exceeds_threshold = f"""any(partner_kind = 'BILATERAL' AND reporter_code IS NULL
        AND estimated_count * 100 > record_count * {FLAG_ABOVE_PCT})"""
    return {
        "read_files": "coalesce(max(read_files), 0)",
        "unreadable_files": "coalesce(max(unreadable_files), 0)",
        "advice": f"IF({exceeds_threshold}, 'FLAG_ESTIMATES', 'FILTER_IF_NEEDED')",
    }


def count_mirror_estimates(landing: DataFrame) -> DataFrame:
    """Count estimated mirror rows by reporter and by role, with advice for reconciliation rows."""
    counts = (
        trim_fields(landing.filter(IS_MIRROR_LINE))
        .groupBy(
            *named_columns(
                reporter="coalesce(reporter_code, '?')",
                role="coalesce(mirror_role, '?')",
            )
        )
        .agg(
            *named_columns(
                lines="count(*)",
                estimates=f"count_if(NOT {parse_boolean('is_reported')})",
            )
        )
        .selectExpr(
            "stack(3, 'REPORTER', reporter, 'ROLE', role, "
            f"IF(role = '{DEFAULT_ROLE}', NULL, 'RECON'), 'ALL') AS (breakdown, member)",
            "lines",
            "estimates",
        )
        .filter("breakdown IS NOT NULL")
    )
    placeholder = inline_table(
        landing.sparkSession,
        "breakdown string, member string, lines bigint, estimates bigint",
        [("RECON", "ALL", 0, 0)],
    )
    advice = case_when(
        {
            "breakdown <> 'RECON'": None,
            f"sum(estimates) * 100 > sum(lines) * {FILTER_ABOVE_PCT}": "FILTER_BY_DEFAULT",
        },
        "KEEP_ALL",
    )
    return (
        union_by_name(counts, placeholder)
        .groupBy("breakdown", "member")
        .agg(
            *named_columns(
                row_count="sum(lines)",
                estimated_count="sum(estimates)",
                pct_estimated=percent(
                    "sum(estimates)", "greatest(sum(lines), 1)", precision=5
                ),
                advice=advice,
            )
        )
    )
