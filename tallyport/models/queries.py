"""Entry points that run the models on a data directory, or on the ``work_dir`` warehouse if given."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.domain import (
    CUTOVER_YEAR,
    FIRST_YEAR,
    FLOW_NAMES,
    GAP_YEAR,
    LAST_PUBLISHED_YEAR,
)
from tallyport.models import benchmarking, breaks, concordance, gravity, imputation
from tallyport.models.poisson_panels import CONVERGED
from tallyport.operators.frames import union_by_name
from tallyport.plans.parts import YEAR_PARTITION_SPEC
from tallyport.sources.workspace import Workspace, read_tables


def allocate_split_codes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Allocate each old product code's trade across the current codes using fitted weights.

    Writes the weights to ``code_concordance``, and the official pre-cutover reports, restated under
    the current codes, to ``restated_trade``. Warns if the fit did not converge.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trade, commodities = workspace.tables("fact_trade", "dim_commodity")
    fit_metrics = workspace.write(
        "code_concordance",
        concordance.fit_concordance(trade, commodities),
        figures={
            "links": "count(*)",
            "most_rounds": "max(rounds)",
            "converged": "every(converged) IS NOT FALSE",
        },
    )
    weights = workspace.read("code_concordance")
    pre_cutover_trade = workspace.read_years("fact_trade", 0, CUTOVER_YEAR - 1)
    restatement_metrics = workspace.write(
        "restated_trade",
        concordance.restate_reports(pre_cutover_trade, weights, commodities),
        divide_by=YEAR_PARTITION_SPEC,
        figures={
            "restated_rows": "count(*)",
            "unallocated_rows": "count_if(NOT is_allocated)",
        },
    )
    status = "PASS" if fit_metrics["converged"] else "WARN"
    workspace.report(
        "allocate_split_codes", status, **fit_metrics, **restatement_metrics
    )
    return weights.select(
        "flow_key", "old_code", "hs6", "old_value_usd", "weight", "allocated_usd"
    )


def benchmark_monthly_trade(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Benchmark the monthly World series to published annual totals, preserving monthly movement.

    Writes the result to ``benchmarked_trade`` and checks that each benchmarked year sums to its
    annual total.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    adjusted = benchmarking.benchmark_months(
        *workspace.tables("fact_trade", "annual_totals")
    )
    workspace.write("benchmarked_trade", adjusted)
    benchmarked = workspace.read("benchmarked_trade")
    checks = benchmarking.check_benchmarks(benchmarked)
    workspace.publish_checks(
        "benchmark_monthly_trade", checks, fail_if="result = 'FAIL'"
    )
    return benchmarked


def trade_macro_elasticity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the elasticity of exports and imports to partner GDP and exchange rates.

    Reports the fit status for each flow and warns if any fit did not converge.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trade = workspace.read_years("fact_trade", FIRST_YEAR, LAST_PUBLISHED_YEAR)
    fits = gravity.fit_elasticities(
        trade, *workspace.tables("fact_macro", "dim_partner")
    )
    converged = all(fit.status == CONVERGED for fit in fits.values())
    workspace.report(
        "trade_macro_elasticity",
        "PASS" if converged else "WARN",
        converged=converged,
        flows={
            FLOW_NAMES[flow]: [fit.status, fit.steps]
            for flow, fit in sorted(fits.items())
        },
    )
    return gravity.build_elasticity_table(spark, fits)


def lane_breaks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the segments between structural breaks in each lane's official level and mirror gap."""
    *trade_dfs, partners = read_tables(
        spark, data_dir, work_dir, "fact_trade", "extra_trade", "dim_partner"
    )
    return breaks.segment_lanes(union_by_name(*trade_dfs), partners)
