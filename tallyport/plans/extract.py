"""Five extract jobs, each turning saved deliveries into a validated staging file.

``force`` reparses deliveries that were already processed. ``rebuild_only`` skips new deliveries
and rebuilds the staging file and audit outputs from those already ingested. The other options
filter what this run ingests; data from earlier runs stays staged. A failed validation produces a
warning and does not fail the job.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.expressions import named_columns, is_in
from tallyport.plans import intake
from tallyport.quality import anchors, annual, coverage
from tallyport.session import run_concurrently
from tallyport.sources.deliveries import get_feed_deliveries, get_file_deliveries
from tallyport.sources.staging_csv import CSV_LAYOUTS
from tallyport.sources.trade_json import is_batch_of
from tallyport.sources.workspace import Workspace
from tallyport.staging.rows import to_landing_rows, stage_feed_responses, stage_trade

# Tariff request filter per scope. Anchor requests are used for validation, so every scope has them.
TARIFF_SCOPES = {
    "home": "startswith(combo_type, 'VN_IMPORT') OR combo_type = 'ANCHOR'",
    "markets": "startswith(combo_type, 'MKT_EXPORT') OR combo_type = 'ANCHOR'",
    "all": None,
}


def extract_home_trade(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    years: Sequence[int] | None = None,
    force: bool = False,
    rebuild_only: bool = False,
) -> DataFrame:
    """Stage the home country's monthly trade as the core file; validate against reference values."""
    workspace = Workspace(spark, data_dir, work_dir)
    batches = _select_deliveries(workspace, "core", years)
    parsed = intake.take_deliveries(workspace, "core", batches, force, rebuild_only)
    staged = stage_trade(parsed)
    return _write_extract_outputs(
        workspace,
        "core",
        parsed,
        staged,
        validations=lambda: _validate_against_cases(workspace, parsed, "HOME"),
        counts=lambda: coverage.extract_coverage(to_landing_rows(staged)),
    )


def extract_bridge_trade(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    years: Sequence[int] | None = None,
    force: bool = False,
    rebuild_only: bool = False,
) -> DataFrame:
    """Stage the home country's reports that use retired product codes.

    The codes are mapped to current ones, and the reports are reconciled against annual totals.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    batches = _select_deliveries(workspace, "bridge", years)
    parsed = intake.take_deliveries(workspace, "bridge", batches, force, rebuild_only)
    staged = stage_trade(parsed, workspace.read("dim_commodity"))
    as_reported = stage_trade(parsed)
    annual_totals = workspace.read_or_empty("annual_totals")
    return _write_extract_outputs(
        workspace,
        "bridge",
        parsed,
        staged,
        validations=lambda: annual.compare_annual_to_staged(annual_totals, as_reported),
        counts=lambda: coverage.extract_coverage(to_landing_rows(as_reported)),
    )


def extract_mirror_trade(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    years: Sequence[int] | None = None,
    reporters: Sequence[str] | None = None,
    force: bool = False,
    rebuild_only: bool = False,
) -> DataFrame:
    """Stage partner-reported trade with the home country, with mapped product codes and roles."""
    workspace = Workspace(spark, data_dir, work_dir)
    batches = _select_deliveries(workspace, "mirror", years, reporters)
    parsed = intake.take_deliveries(workspace, "mirror", batches, force, rebuild_only)
    staged = stage_trade(parsed, workspace.read("dim_commodity"))
    return _write_extract_outputs(
        workspace,
        "mirror",
        parsed,
        staged,
        validations=lambda: _validate_against_cases(workspace, parsed, "MIRROR"),
        counts=lambda: coverage.mirror_coverage(to_landing_rows(staged)),
    )


def extract_tariffs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    scope: str = "all",
    force: bool = False,
    rebuild_only: bool = False,
) -> DataFrame:
    """Stage annual tariff rates from XML responses; ``scope`` is home, markets or all."""
    if scope not in TARIFF_SCOPES:
        raise ValueError(f"scope must be one of {list(TARIFF_SCOPES)}")
    workspace = Workspace(spark, data_dir, work_dir)
    responses = get_feed_deliveries(workspace.read("feed_responses"), "tariff")
    parsed = intake.take_deliveries(
        workspace,
        "tariff",
        responses,
        force,
        rebuild_only,
        only_if=TARIFF_SCOPES[scope],
    )
    staged = stage_feed_responses(parsed, "tariff")
    probes = workspace.read_or_empty("probe_results")
    return _write_extract_outputs(
        workspace,
        "tariff",
        parsed,
        staged,
        validations=lambda: anchors.validate_tariffs(probes, staged),
        counts=lambda: coverage.tariff_coverage(parsed),
    )


def extract_macro(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    rebuild_only: bool = False,
) -> DataFrame:
    """Stage annual macro indicators from JSON responses with varying schemas."""
    workspace = Workspace(spark, data_dir, work_dir)
    responses = get_feed_deliveries(workspace.read("feed_responses"), "macro")
    parsed = intake.take_deliveries(workspace, "macro", responses, force, rebuild_only)
    staged = stage_feed_responses(parsed, "macro")
    probes = workspace.read_or_empty("probe_results")
    return _write_extract_outputs(
        workspace,
        "macro",
        parsed,
        staged,
        validations=lambda: anchors.validate_macro(probes, staged),
        counts=lambda: staged.groupBy("country_iso3").agg(
            *named_columns(row_count="count(*)")
        ),
    )


def _select_deliveries(
    workspace: Workspace,
    staging_file: str,
    years: Sequence[int] | None,
    reporters: Sequence[str] | None = None,
) -> DataFrame:
    """Return a staging file's deliveries, filtered by the reporter and year in their file names.

    File names follow the pattern ``KIND_WHO_YEAR_LIST.json``.
    """
    batches = get_file_deliveries(workspace.read("trade_batches")).filter(
        is_batch_of(staging_file)
    )
    for position, allowed_values in ((1, reporters), (2, years)):
        if allowed_values is not None:
            name_part = f"get(split(name, '[_.]'), {position})"
            batches = batches.filter(is_in(name_part, map(str, allowed_values)))
    return batches


def _validate_against_cases(
    workspace: Workspace, parsed: DataFrame, side: str
) -> DataFrame:
    """Validate against reference values. They use the reported codes, so no mapping is needed."""
    cases = workspace.read_or_empty("mirror_cases")
    lines = to_landing_rows(stage_trade(parsed))
    return anchors.validate_trade(cases, lines).filter(f"side = '{side}'")


def _write_extract_outputs(
    workspace: Workspace,
    feed: str,
    parsed: DataFrame,
    staged: DataFrame,
    validations: Callable[[], DataFrame],
    counts: Callable[[], DataFrame],
) -> DataFrame:
    """Write the staging file, quarantine table and audit outputs from the same parsed rows."""
    run_concurrently(
        workspace.spark,
        lambda: workspace.publish_checks(
            f"{feed}_validations", validations(), warn_if="status <> 'MATCH'"
        ),
        lambda: workspace.publish(f"{feed}_counts", counts()),
        partial(intake.write_staging, workspace, feed, staged),
        partial(intake.quarantine_unreadable, workspace, feed, parsed),
        partial(intake.log_deliveries, workspace, feed, parsed),
    )
    return staged.selectExpr(*CSV_LAYOUTS[feed])
