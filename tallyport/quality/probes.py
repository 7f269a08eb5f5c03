"""API probes of the feeds: data availability classification and redaction for safe sharing."""

from pyspark.sql import DataFrame

from tallyport.functions.expressions import case_when, lookup
from tallyport.functions.numbers import number
from tallyport.functions.text import (
    is_affirmative,
    mask_access_keys,
    slugify,
    sanitize_note,
)

_AREA_RULES = {
    "feed = 'tariff' AND contains(test_name, 'MFN')": "TARIFF_MFN",
    "feed = 'tariff' AND contains(test_name, 'PREF')": "TARIFF_PREF",
    "feed = 'tariff'": "TARIFF_OTHER",
    "feed = 'macro'": "MACRO_INDICATOR",
    "feed = 'trade' AND test_name RLIKE '(?i)annual|monthly'": "TRADE_SMOKE",
}

# Recommendations per coverage area, as (data available, data unavailable).
_RECOMMENDATIONS = {
    "TARIFF_MFN": ("TARIFF_BASELINE_AVAILABLE", "TARIFF_BASELINE_RISK"),
    "TARIFF_PREF": ("TARIFF_PREF_AVAILABLE", "TARIFF_PREF_COVERAGE_RISK"),
    "MACRO_INDICATOR": ("MACRO_CONTEXT_AVAILABLE", "MACRO_CONTEXT_RISK"),
    "TRADE_SMOKE": ("TRADE_SOURCE_AVAILABLE", "RETRY_REQUIRED"),
}
NEEDS_REVIEW = "NEEDS_REVIEW"

# Patterns for extracting the period from a test name, most specific first.
_PERIOD_PATTERNS = ("20[0-9]{2}M[0-9]{2}", "20[0-9]{4}", "20[0-9]{2}")


def sample_field_expr(path: str) -> str:
    """Return a SQL expression that extracts a field from the probe's sample JSON as a string."""
    return f"try_variant_get(try_parse_json(sample_json), '$.{path}', 'STRING')"


def classify_availability(probes: DataFrame) -> DataFrame:
    """Return each relevant probe's coverage area, availability, recommendation and masked note."""
    available = case_when(
        {"NOT succeeded": "NO", "found IS NULL": "UNKNOWN", "found > 0": "YES"}, "NO"
    )
    is_trade_gap = "feed = 'trade' AND succeeded AND found = 0"
    status = case_when(
        {"available = 'YES'": "AVAILABLE", is_trade_gap: "NO_DATA_BUT_API_OK"},
        "MISSING_OR_FAILED",
    )
    available_action, unavailable_action = (
        lookup("area", dict(zip(_RECOMMENDATIONS, actions)), NEEDS_REVIEW)
        for actions in zip(*_RECOMMENDATIONS.values())
    )
    period_exprs = ", ".join(
        f"regexp_substr(test_name, '{pattern}')" for pattern in _PERIOD_PATTERNS
    )
    return (
        probes.selectExpr(
            "*",
            f"{case_when(_AREA_RULES)} AS area",
            f"{is_affirmative('ok')} AS succeeded",
            f"try_cast({number('row_count', 'DECIMAL(38,19)')} AS BIGINT) AS found",
        )
        .filter("area IS NOT NULL")
        .selectExpr(
            "test_name",
            "tested_at",
            "area AS coverage_area",
            f"IF(feed = 'trade', coalesce({period_exprs}), NULL) AS year_or_month",
            "found AS row_count",
            f"{available} AS available",
            f"{status} AS coverage_status",
            f"""CASE
                WHEN available = 'YES' THEN {available_action}
                WHEN {is_trade_gap} THEN 'TRADE_RECENT_YEAR_GAP'
                ELSE {unavailable_action} END AS scope_recommendation""",
            f"{sanitize_note(mask_access_keys('note'))} AS note",
        )
    )


def without_access_keys(probes: DataFrame) -> DataFrame:
    """Mask access keys in probe names and notes, where error messages often include URLs."""
    return probes.selectExpr(
        "* EXCEPT (test_name, note)",
        *[
            f"{mask_access_keys(column)} AS {column}"
            for column in ("test_name", "note")
        ],
    )


def format_probes(probes: DataFrame) -> DataFrame:
    """Return each probe's file name slug, masked URL, one-line note and formatted sample value."""
    value_exprs = [
        number(sample_field_expr(name), "DECIMAL(38,2)")
        for name in ("primaryValue", "value")
    ]
    return probes.selectExpr(
        f"{slugify('test_name')} AS slug",
        "tested_at",
        f"{mask_access_keys('url')} AS url",
        f"{sanitize_note('note')} AS note",
        f"coalesce(format_number(coalesce({', '.join(value_exprs)}), 2), '') AS value_text",
    )
