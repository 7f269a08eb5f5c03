"""Coverage, gap and duplicate checks for the staging files and the warehouse."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallyport.domain import (
    CUTOVER_YEAR,
    FLOW_CODES,
    GAP_YEAR,
    PERSPECTIVE_CODES,
    TARIFF_TYPE_CODES,
    WORLD,
    YEARS,
)
from tallyport.functions.expressions import (
    case_when,
    sql_literals,
    lookup,
    named_columns,
    is_in,
)
from tallyport.functions.numbers import number
from tallyport.functions.periods import is_valid_period, period_year, year_of
from tallyport.functions.trade import is_product_code
from tallyport.operators.frames import (
    aggregate_grouping_sets,
    inline_table,
    union_by_name,
)
from tallyport.staging.landing import (
    COUNTERPARTY_EXPR,
    CURRENT_CODE_EXPR,
    IS_MIRROR_LINE,
    PERSPECTIVE_EXPR,
    trim_fields,
)
from tallyport.staging.rows import DEFAULT_ROLE
from tallyport.warehouse.dimensions import with_date_attributes

_MONTH_COUNT_EXPR = f"count(DISTINCT IF({is_valid_period('period')}, period, NULL))"


def coverage_audit(
    landing: DataFrame,
    commodities: DataFrame,
    years: Iterable[int] = YEARS,
    gap_year: int = GAP_YEAR,
) -> DataFrame:
    """Check that each landed product has twelve months of World data for every flow and year.

    Months are tracked in a bitmask, so duplicate rows are combined before the shuffle.
    """
    flow_years = [f"{flow}{year}" for flow in FLOW_CODES.values() for year in years]
    flow_year_expr = "concat(flow_code, left(period, 4))"
    coverage_expr = (
        "struct(bit_count(bit_or(month_bit)) AS months, any(is_core) AS has_core)"
    )
    product_coverage = (
        trim_fields(landing.filter(f"NOT {IS_MIRROR_LINE}"))
        .filter(f"{is_valid_period('period')} AND {is_product_code(CURRENT_CODE_EXPR)}")
        .selectExpr(
            f"{CURRENT_CODE_EXPR} AS hs6",
            f"IF(partner_code = '{WORLD}' AND {is_in(flow_year_expr, flow_years)}, {flow_year_expr}, '') AS cell",
            "shiftleft(1, int(right(period, 2))) AS month_bit",
            "staging_file = 'core' AS is_core",
        )
        .groupBy("hs6", "cell")
        .agg(*named_columns(seen=coverage_expr))
        .groupBy("hs6")
        .agg(*named_columns(found="map_from_entries(collect_list((cell, seen)))"))
    )
    status = f"""CASE
        WHEN year = {gap_year} THEN IF(months = 0, 'GAP{gap_year}', concat('HAS_', months))
        WHEN months = 12 THEN 'OK'
        WHEN year < {CUTOVER_YEAR} AND old_hs6 IS NOT NULL AND found[cell].has_core IS NOT TRUE
            THEN 'BRIDGE_MISSING'
        WHEN months = 0 THEN 'FAIL_EMPTY'
        ELSE concat('PARTIAL_', months) END"""
    severity = case_when(
        {
            "status IN ('BRIDGE_MISSING', 'FAIL_EMPTY')": "FAIL",
            "status LIKE 'PARTIAL%'": "WARN",
        },
        "PASS",
    )
    return (
        product_coverage.join(commodities, "hs6", "left")
        .selectExpr("*", f"explode(array({sql_literals(flow_years)})) AS cell")
        .selectExpr(
            "hs6",
            "left(cell, 1) AS flow_code",
            f"{period_year('substr(cell, 2)')} AS year",
            "coalesce(found[cell].months, 0) AS months",
            f"{status} AS status",
            f"{severity} AS severity",
        )
    )


def pivot_coverage(audit: DataFrame, years: Iterable[int] = YEARS) -> DataFrame:
    """Pivot the coverage audit to one row per flow and product, with one column per year."""
    return (
        audit.groupBy("flow_code", "hs6")
        .pivot("year", list(years))
        .agg(*named_columns(s="max(status)"))
    )


def find_grain_conflicts(landing: DataFrame) -> DataFrame:
    """Find duplicate grain keys in the landing data, flagging those in both core and bridge."""
    grain_keys = ["perspective_key", "period", "partner_code", "hs6", "flow_code"]
    return (
        trim_fields(landing)
        .selectExpr(
            f"{PERSPECTIVE_EXPR} AS perspective_key",
            "period",
            f"{COUNTERPARTY_EXPR} AS partner_code",
            f"{CURRENT_CODE_EXPR} AS hs6",
            "flow_code",
            "staging_file",
            f"{number('primary_value_usd')} AS value",
        )
        .dropna(subset=grain_keys)
        .groupBy(*grain_keys)
        .agg(
            *named_columns(
                line_count="count(*)",
                value_count="count(DISTINCT value)",
                core_and_bridge="any(staging_file = 'core') AND any(staging_file = 'bridge')",
            )
        )
        .filter("line_count > 1")
    )


def find_bridge_overlaps(landing: DataFrame) -> DataFrame:
    """Find grain keys that appear in both the core and bridge files."""
    conflicts = find_grain_conflicts(landing.filter(f"NOT {IS_MIRROR_LINE}"))
    return conflicts.filter("core_and_bridge").drop("value_count", "core_and_bridge")


def extract_coverage(landing: DataFrame) -> DataFrame:
    """Count rows and distinct months per home file: by flow and year, by code, and in total."""
    grouping_sets = {
        "FLOW_YEAR": ["staging_file", "flow_code", "year"],
        "CODE": ["staging_file", "hs6"],
        "TOTAL": ["staging_file"],
    }
    home_rows = trim_fields(landing.filter(f"NOT {IS_MIRROR_LINE}"))
    return aggregate_grouping_sets(
        home_rows,
        "breakdown",
        grouping_sets,
        row_count="count(*)",
        month_count=_MONTH_COUNT_EXPR,
    ).selectExpr("staging_file", "breakdown", "* EXCEPT (staging_file, breakdown)")


def mirror_coverage(landing: DataFrame) -> DataFrame:
    """Count mirror rows and distinct months by reconciliation lane, batch and default role."""
    grouping_sets = {
        "RECON": ["reporter_code", "mirror_role", "hs6_original"],
        "BATCH": ["batch_id"],
        DEFAULT_ROLE: ["mirror_role"],
    }
    # Emit the default-role breakdown even when empty. This row has no line_id, so it isn't counted.
    placeholder = inline_table(
        landing.sparkSession, "mirror_role string", [(DEFAULT_ROLE,)]
    )
    mirror_rows = union_by_name(
        trim_fields(landing.filter(IS_MIRROR_LINE)), placeholder
    )
    is_default_role = f"mirror_role <=> '{DEFAULT_ROLE}'"
    return (
        aggregate_grouping_sets(
            mirror_rows,
            "breakdown",
            grouping_sets,
            row_count="count(line_id)",
            month_count=_MONTH_COUNT_EXPR,
        )
        .filter(
            f"IF(breakdown = '{DEFAULT_ROLE}', {is_default_role}, row_count > 0 AND NOT {is_default_role})"
        )
        .selectExpr(
            "breakdown",
            "reporter_code",
            f"nullif(mirror_role, '{DEFAULT_ROLE}') AS mirror_role",
            "hs6_original",
            "batch_id",
            "row_count",
            "month_count",
        )
    )


def tariff_coverage(parsed: DataFrame) -> DataFrame:
    """Summarize tariff request outcomes, row counts and year ranges by request, type and total."""
    requests = parsed.groupBy("name", "combo_type", "status").agg(
        *named_columns(
            staged="count_if(is_staged)",
            earliest="min(year) FILTER (WHERE is_staged)",
            latest="max(year) FILTER (WHERE is_staged)",
        )
    )
    grouping_sets = {
        "REQUEST": ["combo_type", "name"],
        "TYPE": ["combo_type"],
        "TOTAL": [],
    }
    # Emit the total even when there are no requests. This row isn't counted as a request.
    placeholder = inline_table(parsed.sparkSession, "staged bigint", [(0,)])
    return (
        aggregate_grouping_sets(
            union_by_name(requests, placeholder),
            "breakdown",
            grouping_sets,
            request_count="count(status)",
            ok_count="count_if(status IN ('OK', 'UNREADABLE'))",
            no_data_count="count_if(status = 'NO_DATA')",
            row_count="sum(staged)",
            first_year="min(earliest)",
            last_year="max(latest)",
        )
        .filter("request_count > 0 OR breakdown = 'TOTAL'")
        .selectExpr(
            "breakdown",
            "combo_type",
            "name AS request",
            "* EXCEPT (breakdown, combo_type, name)",
        )
    )


def _count_values_by_source(
    trade: DataFrame, tariffs: DataFrame, macro: DataFrame
) -> DataFrame:
    """Count stored values per source, partner and date key, in the ``figures`` column."""

    def count_facts(facts: DataFrame, source_expr: str, *extra_keys: str) -> DataFrame:
        return (
            facts.groupBy("partner_key", "date_key", *extra_keys)
            .count()
            .selectExpr(
                f"{source_expr} AS source_name",
                "partner_key",
                "date_key",
                "count AS figures",
            )
        )

    tariff_source = f"concat('TARIFF_', {lookup('tariff_type_key', TARIFF_TYPE_CODES)})"
    return union_by_name(
        count_facts(
            trade, lookup("perspective_key", PERSPECTIVE_CODES), "perspective_key"
        ),
        count_facts(
            tariffs.filter("ad_valorem_pct IS NOT NULL"),
            tariff_source,
            "tariff_type_key",
        ),
        count_facts(macro.filter("value IS NOT NULL"), "'MACRO'"),
    )


def source_freshness(
    trade: DataFrame, tariffs: DataFrame, macro: DataFrame, target_year: int = GAP_YEAR
) -> DataFrame:
    """Compute the lag behind ``target_year`` for each source, overall and per partner."""
    target_year_count = f"sum(IF({year_of('date_key')} = {target_year}, figures, 0))"
    grouping_sets = [["source_name", "partner_key"], ["source_name"]]
    return (
        _count_values_by_source(trade, tariffs, macro)
        .groupingSets(grouping_sets, "source_name", "partner_key")
        .agg(
            *named_columns(
                latest_date_key="max(date_key)",
                lag_years=f"{target_year} - {year_of('max(date_key)')}",
                target_year_rows=target_year_count,
                has_target_year=f"{target_year_count} > 0",
            )
        )
    )


def calendar_coverage(
    trade: DataFrame, tariffs: DataFrame, macro: DataFrame
) -> DataFrame:
    """Every month and year key from the first year in use to the last, with figures per source.

    Unlike the date dimension, this calendar has no holes, so a period without data stands out.
    """
    source_counts = _count_values_by_source(trade, tariffs, macro)
    first_year = year_of("min(date_key)")
    last_year = year_of("max(date_key)")
    date_spine = (
        source_counts.selectExpr(f"sequence({first_year}, {last_year}) AS years")
        .selectExpr("explode(years) AS year")
        .selectExpr("explode(sequence(year * 100, year * 100 + 12)) AS date_key")
    )
    source_filters = {
        "official_rows": "source_name = 'VN_REPORTED'",
        "mirror_rows": "source_name = 'PARTNER_MIRROR'",
        "tariff_rows": "source_name LIKE 'TARIFF%'",
        "macro_rows": "source_name = 'MACRO'",
    }
    count_exprs = {
        name: f"sum(IF({condition}, figures, 0))"
        for name, condition in source_filters.items()
    }
    period_counts = (
        union_by_name(source_counts, date_spine)
        .groupBy("date_key")
        .agg(*named_columns(**count_exprs))
    )
    return with_date_attributes(period_counts).selectExpr(
        f"* EXCEPT ({', '.join(count_exprs)})", *count_exprs
    )
