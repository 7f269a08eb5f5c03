"""Registry of the jobs and reports that run on a data directory, and their portable SQL, if any.

Each package stores reference queries for its entry points in ``sql/NAME.sql``, written for
DuckDB over the input tables. The tests compare Spark's results against these queries.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tallyport.analytics import queries as analytics
from tallyport.models import queries as models
from tallyport.plans import (
    churn,
    extract,
    history,
    intake,
    land,
    lineage,
    load_dimensions,
    load_facts,
    marts,
    rebuild,
    refresh,
    setup,
    summary,
)
from tallyport.quality import queries as quality
from tallyport.reconcile import queries as reconcile
from tallyport.staging import queries as staging
from tallyport.streaming import reconciliation, trade_batches

_MODULES = (
    staging,
    intake,
    extract,
    land,
    setup,
    load_dimensions,
    load_facts,
    history,
    marts,
    summary,
    churn,
    refresh,
    lineage,
    rebuild,
    trade_batches,
    reconciliation,
    reconcile,
    analytics,
    models,
    quality,
)


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take ``(spark, data_dir, work_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def load_portable_sql(name: str) -> str | None:
    """Load the query ``name``, if any, expanding each ``{{other}}`` placeholder as a subquery."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        return None
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: "(\n" + load_portable_sql(match[1]) + ")", sql
    )
