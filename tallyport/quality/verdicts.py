"""Roll up data quality checks into a verdict per extraction task and an overall verdict."""

from pyspark.sql import DataFrame

from tallyport.functions.expressions import case_when, sql_literals, named_columns
from tallyport.operators.frames import inline_table, union_by_name

TASKS = (
    "home_extract",
    "mirror_extract",
    "tariff_extract",
    "macro_extract",
    "annual_check",
    "coverage",
)
VERDICTS = ("PASS", "WARN", "FAIL")
_PASS, _WARN, _FAIL = range(3)


def roll_up_verdicts(
    trade_checks: DataFrame,
    tariff_checks: DataFrame,
    macro_checks: DataFrame,
    annual_checks: DataFrame,
    coverage_checks: DataFrame,
) -> DataFrame:
    """Return check counts, ``status_counts`` and a verdict for each task and overall.

    The overall verdict is the worst task verdict. A task with no checks fails because its
    results are missing. Differences between annual totals and monthly sums are inherent in the
    source and do not affect any verdict.
    """
    checks = union_by_name(
        trade_checks.selectExpr(
            "IF(side = 'HOME', 'home_extract', 'mirror_extract') AS task", "status"
        ),
        tariff_checks.selectExpr("'tariff_extract' AS task", "status"),
        macro_checks.selectExpr("'macro_extract' AS task", "status"),
        annual_checks.selectExpr("'annual_check' AS task", "status"),
        coverage_checks.selectExpr("'coverage' AS task", "severity AS status"),
        inline_table(
            trade_checks.sparkSession, "task string", [(task,) for task in TASKS]
        ),
    )
    severity = case_when(
        {
            "sum(checks) OVER (PARTITION BY task) = 0": _FAIL,
            "task = 'annual_check' OR status IS NULL OR passed": _PASS,
            "status = 'FAIL'": _FAIL,
        },
        _WARN,
    )
    return (
        checks.groupBy("task", "status")
        .agg(
            *named_columns(checks="count(status)", passed="status IN ('MATCH', 'PASS')")
        )
        .selectExpr("*", f"{severity} AS severity")
        .selectExpr("* EXCEPT (task)", "explode(array(task, 'overall')) AS task")
        .groupBy("task", "status", "passed")
        .agg(*named_columns(checks="sum(checks)", severity="max(severity)"))
        .groupBy("task")
        .agg(
            *named_columns(
                check_count="sum(checks)",
                passed_count="sum(IF(passed, checks, 0))",
                verdict=f"array({sql_literals(VERDICTS)})[max(severity)]",
                status_counts="map_from_entries(sort_array("
                "collect_list((status, checks)) FILTER (WHERE status IS NOT NULL)))",
            )
        )
    )
