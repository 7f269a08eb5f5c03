"""Aggregation that enforces the warehouse's usage rules.

Rates are weighted (R2), World is excluded from trade sums (R3) and perspectives are grouped
separately (R4) automatically. Sums across units (R1) or time grains (R5) are rejected as invalid.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyport.analytics.tariffs import mean_rate
from tallyport.domain import HOME_GENERAL
from tallyport.functions.expressions import literal, named_columns
from tallyport.functions.periods import month_of, quarter_of, year_of
from tallyport.operators.frames import conform_to_schema, inline_table, union_by_name
from tallyport.schemas import TRADE_MEASURES, parse_column_types
from tallyport.sources.tariff_xml import LINE_COUNT_ATTRIBUTES
from tallyport.warehouse.dimensions import filter_countries
from tallyport.warehouse.lookups import USAGE_RULES

RATE = "ad_valorem_pct"

# MEASURES maps each stored measure to its fact table, its aggregate expression, and the grouping
# keys required to avoid mixing units (at least one key from each set).
_PRODUCT_KEYS = {"hs6", "commodity_key"}
_COUNTRY_KEYS = {"partner_code", "partner_key"}
MEASURES = {
    **{name: ("trade", f"sum({name})", []) for name in TRADE_MEASURES},
    "qty": ("trade", "sum(qty)", [_PRODUCT_KEYS]),
    RATE: ("tariff", mean_rate(), []),
    "min_rate": ("tariff", "min(min_rate)", []),
    "max_rate": ("tariff", "max(max_rate)", []),
    **{name: ("tariff", f"sum({name})", []) for name in LINE_COUNT_ATTRIBUTES},
    "value": ("macro", "sum(value)", [{"indicator_key"}, _COUNTRY_KEYS]),
}

# Derived grouping keys, available in addition to the fact and dimension columns.
_SUBANNUAL_PERIODS = {"month": month_of("date_key"), "quarter": quarter_of("date_key")}
_CODE_PREFIXES = {"hs4": "left(hs6, 4)", "hs2": "left(hs6, 2)"}

_RESULT_SCHEMA = """
    request string, perspective_key int, flow_key int, calendar_year int, member string,
    amount decimal(29,4), refused_by string"""


class RuleViolation(ValueError):
    """Raised when a requested aggregation would violate the usage rule ``rule``."""

    def __init__(self, rule: str):
        super().__init__(f"{rule}: {USAGE_RULES[rule]}")
        self.rule = rule


@dataclass(frozen=True)
class MeasureRequest:
    """A measure, its grouping keys within each year and, for tariff measures, the combo code."""

    measure: str
    by: Sequence[str]
    combo_code: str = HOME_GENERAL


STANDARD_REQUESTS = {
    "value_by_region": MeasureRequest("primary_value_usd", ["region"]),
    "qty_by_hs6": MeasureRequest("qty", ["hs6"]),
    "mfn_rate_by_group": MeasureRequest(RATE, ["commodity_group"]),
    "qty_by_region": MeasureRequest("qty", ["region"]),
    "mfn_rate_by_month": MeasureRequest(RATE, ["month"]),
}


def compute_governed_total(
    trade: DataFrame,
    tariffs: DataFrame,
    partners: DataFrame,
    commodities: DataFrame,
    request: MeasureRequest,
    macro: DataFrame | None = None,
) -> DataFrame:
    """Aggregate one of ``MEASURES`` into ``amount``, grouped by fact or dimension attributes.

    Raises ``RuleViolation`` if the request violates a usage rule. Macro measures require the
    ``macro`` fact table.
    """
    if request.measure not in MEASURES:
        raise ValueError(f"Unknown measure in {request}; there are {list(MEASURES)}")
    fact_name, agg_expr, required_key_sets = MEASURES[request.measure]
    if fact_name != "trade" and set(request.by) & set(_SUBANNUAL_PERIODS):
        raise RuleViolation("R5")
    if any(key_set.isdisjoint(request.by) for key_set in required_key_sets):
        raise RuleViolation("R1")

    implicit_keys, derived_keys = [], {
        "calendar_year": year_of("date_key"),
        **_SUBANNUAL_PERIODS,
    }
    if fact_name == "macro":
        facts = macro.join(partners, "partner_key")
    else:
        if fact_name == "trade":
            facts = trade.join(filter_countries(partners), "partner_key")
            implicit_keys = ["perspective_key", "flow_key"]
        else:
            tariff_filter = f"combo_code = {literal(request.combo_code)} AND {request.measure} IS NOT NULL"
            facts = tariffs.filter(tariff_filter).join(partners, "partner_key")
        facts, derived_keys = (
            facts.join(commodities, "commodity_key"),
            derived_keys | _CODE_PREFIXES,
        )
    available_keys = {
        name: f"`{name}`" for name in facts.columns if name not in MEASURES
    } | derived_keys
    if not set(request.by) <= set(available_keys):
        raise ValueError(
            f"Unknown grouping in {request}; there are {list(available_keys)}"
        )
    group_keys = {
        name: available_keys[name]
        for name in (*implicit_keys, "calendar_year", *request.by)
    }
    return facts.groupBy(*named_columns(**group_keys)).agg(
        *named_columns(amount=agg_expr)
    )


def evaluate_requests(
    trade: DataFrame,
    tariffs: DataFrame,
    partners: DataFrame,
    commodities: DataFrame,
    requests: Mapping[str, MeasureRequest] = STANDARD_REQUESTS,
    macro: DataFrame | None = None,
) -> DataFrame:
    """Union the results of named requests. A rejected request yields one row naming the violated rule."""
    results = []
    for name, request in requests.items():
        try:
            totals = compute_governed_total(
                trade, tariffs, partners, commodities, request, macro
            )
        except RuleViolation as violation:
            result = inline_table(
                trade.sparkSession,
                "request string, refused_by string",
                [(name, violation.rule)],
            )
        else:
            group_columns = ", ".join(request.by)
            member_expr = (
                group_columns
                if len(request.by) == 1
                else f"to_json(struct({group_columns}))"
            )
            result = totals.selectExpr(
                "*", f"{literal(name)} AS request", f"{member_expr} AS member"
            )
        results.append(
            conform_to_schema(result, _RESULT_SCHEMA, {}).selectExpr(
                *parse_column_types(_RESULT_SCHEMA)
            )
        )
    return union_by_name(*results)
