"""Data quality checks and profiles over a data directory, or the warehouse in ``work_dir`` if set.

Queries that publish results write them to ``work_dir``, or to a temporary directory if it is unset.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.domain import GAP_YEAR
from tallyport.operators.frames import observe_metrics, union_by_name
from tallyport.quality import (
    anchors,
    annual,
    coverage,
    dependencies,
    descriptions,
    estimated,
    probes,
    scope,
    verdicts,
)
from tallyport.schemas import FACT_TABLES, STAR_SCHEMAS
from tallyport.session import run_concurrently
from tallyport.sources.deliveries import get_feed_deliveries, get_latest_deliveries
from tallyport.sources.tariff_xml import parse_tariffs
from tallyport.sources.workspace import Workspace, read_tables
from tallyport.staging.rows import stage_macro, stage_tariffs

_TOP_DISCREPANCY_LIMIT = 10


def discover_dependencies(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    tables: Sequence[str] = (*FACT_TABLES, "dim_partner", "dim_commodity"),
) -> DataFrame:
    """Find functional dependencies on one or two columns that hold for at least 99% of rows."""

    def find_table_dependencies(table_name: str) -> DataFrame:
        dependencies_df = dependencies.find_minimal_dependencies(
            *read_tables(spark, data_dir, work_dir, table_name)
        )
        return dependencies_df.select(F.lit(table_name).alias("table_name"), "*")

    return union_by_name(
        *run_concurrently(
            spark,
            *[partial(find_table_dependencies, table_name) for table_name in tables],
        )
    )


def match_descriptions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fuzzy-match each source code and description to all similar product names, ignoring word order."""
    table_names = ("trade_landing", "annual_totals", "dim_commodity")
    *source_dfs, commodities = read_tables(spark, data_dir, work_dir, *table_names)
    return descriptions.match_descriptions(
        descriptions.get_code_descriptions(*source_dfs), commodities
    )


def acceptance_anchors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the trade fact table against published annual totals and mirror anchor values."""
    table_names = ("fact_trade", "annual_totals", "mirror_cases")
    trade, annual_totals, cases = read_tables(spark, data_dir, work_dir, *table_names)
    return union_by_name(
        annual.check_annual_anchors(trade, annual_totals),
        anchors.check_cell_anchors(trade, cases),
    )


def annual_vs_monthly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare annual totals to monthly World sums, separating rounding from real discrepancies."""
    tables = read_tables(spark, data_dir, work_dir, "annual_totals", "fact_trade")
    return annual.compare_annual_to_monthly(*tables)


def anchor_bands(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grade the landed World sums for the last published year against the annual totals."""
    tables = read_tables(spark, data_dir, work_dir, "trade_landing", "annual_totals")
    return annual.anchor_bands(*tables)


def world_containment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return all product-years whose landed partner sum exceeds World, and report the worst."""
    workspace = Workspace(spark, data_dir, work_dir)
    violations = annual.world_containment(workspace.read("trade_landing"))
    published = workspace.publish("world_containment", violations)
    top_violations = published.orderBy(
        F.desc("ratio"), "hs6", "flow_code", "year"
    ).take(_TOP_DISCREPANCY_LIMIT)
    status = "WARN" if top_violations else "PASS"
    workspace.report(
        "world_containment", status, worst=[row.asDict() for row in top_violations]
    )
    return published


def validate_trade_anchors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check that landed home and mirror values still match their recorded anchor values."""
    tables = read_tables(spark, data_dir, work_dir, "mirror_cases", "trade_landing")
    return anchors.validate_trade(*tables)


def validate_tariff_anchors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check that newly extracted tariff rates match those returned by earlier API probes."""
    probe_results, responses = read_tables(
        spark, data_dir, work_dir, "probe_results", "feed_responses"
    )
    return anchors.validate_tariffs(probe_results, stage_tariffs(responses))


def validate_macro_revisions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check whether the source has revised the macro values returned by earlier API probes."""
    probe_results, responses = read_tables(
        spark, data_dir, work_dir, "probe_results", "feed_responses"
    )
    return anchors.validate_macro(probe_results, stage_macro(responses))


def coverage_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check that landed home data has 12 monthly World totals per product, flow and year."""
    workspace = Workspace(spark, data_dir, work_dir)
    landing, annual_totals = workspace.tables("trade_landing", "annual_totals")

    def publish_audit() -> DataFrame:
        audit_results = workspace.publish_checks(
            "coverage_audit",
            coverage.coverage_audit(landing, workspace.read("dim_commodity")),
            fail_if="severity = 'FAIL'",
            warn_if="severity = 'WARN'",
        )
        workspace.publish("coverage_grid", coverage.pivot_coverage(audit_results))
        return audit_results

    audit_results, *_ = run_concurrently(
        spark,
        publish_audit,
        lambda: workspace.publish(
            "anchor_bands",
            annual.anchor_bands(landing, annual_totals).filter("status <> 'MATCH'"),
        ),
        lambda: workspace.publish(
            "world_containment", annual.world_containment(landing)
        ),
    )
    return audit_results


def landing_grain_conflicts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find duplicate cells in staging; fail if any appear in both the core and bridge data."""
    workspace = Workspace(spark, data_dir, work_dir)
    conflicts = coverage.find_grain_conflicts(workspace.read("trade_landing"))
    return workspace.publish_checks(
        "landing_grain_conflicts", conflicts, fail_if="core_and_bridge"
    )


def extract_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count landed home rows per flow and year, and months with data per product."""
    return coverage.extract_coverage(
        *read_tables(spark, data_dir, work_dir, "trade_landing")
    )


def mirror_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count landed mirror months per partner, role and product, and rows per batch."""
    return coverage.mirror_coverage(
        *read_tables(spark, data_dir, work_dir, "trade_landing")
    )


def tariff_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarize which tariff requests returned data and for which years, by request, type and overall."""
    (responses,) = read_tables(spark, data_dir, work_dir, "feed_responses")
    return coverage.tariff_coverage(
        parse_tariffs(get_latest_deliveries(get_feed_deliveries(responses, "tariff")))
    )


def source_freshness(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute how far each source, and each partner within it, lags behind the unpublished year."""
    return coverage.source_freshness(
        *read_tables(spark, data_dir, work_dir, *FACT_TABLES)
    )


def calendar_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count each source's rows per period over a continuous calendar of all years in use."""
    return coverage.calendar_coverage(
        *read_tables(spark, data_dir, work_dir, *FACT_TABLES)
    )


def estimated_share_raw(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the estimated records in the raw trade files, by reporter."""
    workspace = Workspace(spark, data_dir, work_dir)
    counts, observation = observe_metrics(
        estimated.count_raw_estimates(workspace.read("trade_batches")),
        **estimated.raw_summary_exprs(),
    )
    shares = workspace.publish(
        "estimated_share_raw",
        counts.filter("partner_kind IS NOT NULL").drop(
            "read_files", "unreadable_files"
        ),
    )
    status = "WARN" if observation.get["unreadable_files"] else "PASS"
    workspace.report("estimated_share_raw", status, **observation.get)
    return shares


def estimated_share_mirror(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the share of estimates in landed mirror data and whether reconciliation should skip them."""
    workspace = Workspace(spark, data_dir, work_dir)
    shares = estimated.count_mirror_estimates(workspace.read("trade_landing"))
    return workspace.publish("estimated_share_mirror", shares)


def availability_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify data availability in the three feeds from API probes, with recommended actions."""
    workspace = Workspace(spark, data_dir, work_dir)
    matrix = probes.classify_availability(workspace.read("probe_results"))
    return workspace.publish("availability_matrix", matrix, csv=True).drop("note")


def publish_probe_evidence(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the formatted API probe results and publish a copy with access keys removed."""
    workspace = Workspace(spark, data_dir, work_dir)
    probe_results = workspace.read("probe_results")
    workspace.publish(
        "probes",
        probes.format_probes(probes.without_access_keys(probe_results)),
        csv=True,
    )
    return probes.format_probes(probe_results)


def scope_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recommend which candidate product codes to keep, from recent annual totals and descriptions."""
    workspace = Workspace(spark, data_dir, work_dir)
    commodities, annual_totals = workspace.tables("dim_commodity", "annual_totals")
    profile, is_unpublished = run_concurrently(
        spark,
        lambda: workspace.publish(
            "scope_profile", scope.scope_profile(commodities, annual_totals), csv=True
        ),
        annual.get_published_totals(annual_totals, GAP_YEAR).isEmpty,
    )
    workspace.report(
        "scope_profile", gap_year=GAP_YEAR, has_annual_figures=not is_unpublished
    )
    return profile


def coverage_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Union spot checks and API probe results into one schema and publish the result."""
    workspace = Workspace(spark, data_dir, work_dir)
    tables = workspace.tables("mirror_cases", "fact_trade", "probe_results")
    dimensions = map(workspace.read_or_empty, ("dim_partner", "dim_commodity"))
    return workspace.publish(
        "coverage_matrix", scope.build_coverage_matrix(*tables, *dimensions), csv=True
    )


def scope_recommendations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the coverage matrix and return its row counts by area, status and action."""
    return scope.count_recommendations(coverage_matrix(spark, data_dir, work_dir))


def qa_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Roll up all extract validations and the coverage audit into per-task and overall verdicts."""
    workspace = Workspace(spark, data_dir, work_dir)
    landing, probe_results, responses = workspace.tables(
        "trade_landing", "probe_results", "feed_responses"
    )
    task_verdicts = verdicts.roll_up_verdicts(
        anchors.validate_trade(workspace.read("mirror_cases"), landing),
        anchors.validate_tariffs(probe_results, stage_tariffs(responses)),
        anchors.validate_macro(probe_results, stage_macro(responses)),
        annual.compare_annual_to_monthly(
            *workspace.tables("annual_totals", "fact_trade")
        ),
        coverage.coverage_audit(landing, workspace.read("dim_commodity")),
    )
    return workspace.publish_checks(
        "qa_rollup",
        task_verdicts,
        fail_if="verdict = 'FAIL'",
        warn_if="verdict = 'WARN'",
    ).drop("status_counts")
