"""Reconciliation queries over a data directory, or the warehouse in ``work_dir`` if set."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.domain import GAP_YEAR
from tallyport.reconcile import agreement, cases, cells, freight, gaps
from tallyport.schemas import TRADE_STAR_TABLES
from tallyport.session import run_concurrently
from tallyport.sources.workspace import Workspace, read_tables


def reconcile_trade(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile home and mirror reports and register the ``trade_reconciliation`` temp view."""
    reconciled = cells.reconcile(*read_tables(spark, data_dir, work_dir, "fact_trade"))
    reconciled.createOrReplaceTempView(cells.RECONCILIATION_VIEW)
    return reconciled


def reporting_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find each run of months in which a lane has no official data, with or without mirror data."""
    return gaps.reporting_gaps(
        *read_tables(spark, data_dir, work_dir, *TRADE_STAR_TABLES)
    )


def fit_freight_factors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit freight factors on two-sided exports and store them separately from the fixed factors."""
    workspace = Workspace(spark, data_dir, work_dir)
    fitted_factors = freight.fit_freight_factors(*workspace.tables(*TRADE_STAR_TABLES))
    workspace.write("fitted_freight_factor", fitted_factors)
    return workspace.read("fitted_freight_factor")


def asymmetry_by_partner(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare each partner's totals to the home country's over the cells that both reported."""
    return agreement.asymmetry_by_partner(
        *read_tables(spark, data_dir, work_dir, *TRADE_STAR_TABLES)
    )


def reconciliation_quality_cube(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarize agreement between home and mirror values by region and year, with all subtotals."""
    return agreement.build_quality_cube(
        *read_tables(spark, data_dir, work_dir, *TRADE_STAR_TABLES)
    )


def discrepancy_quantiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute discrepancy quantiles per product group, flow and year, for tuning the thresholds."""
    tables = read_tables(spark, data_dir, work_dir, "fact_trade", "dim_commodity")
    return agreement.compute_discrepancy_quantiles(*tables)


def mirror_anomalies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find months whose mirror-to-home ratio is an outlier for its partner, product and flow."""
    return agreement.detect_mirror_anomalies(
        *read_tables(spark, data_dir, work_dir, "fact_trade")
    )


def mirror_case_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run and publish the requested spot checks, quarantining cases with an invalid direction."""
    workspace = Workspace(spark, data_dir, work_dir)
    mirror_cases, trade = workspace.tables("mirror_cases", "fact_trade")
    case_results, _ = run_concurrently(
        spark,
        lambda: workspace.publish(
            "mirror_cases", cases.check_cases(mirror_cases, trade), csv=True
        ),
        lambda: workspace.write(
            "quarantine/mirror_cases", cases.find_invalid_direction_cases(mirror_cases)
        ),
    )
    return case_results.drop("period", "partner_code", "hs6")
