"""SQL expressions for trade perspectives, flows, routes and mirror discrepancy levels."""

from tallyport.domain import (
    EXPORT,
    DISCREPANCY_THRESHOLDS,
    IMPORT,
    MIRROR,
    OFFICIAL,
    ROUTES,
    UNKNOWN_ROUTE,
    WORLD,
)
from tallyport.functions.expressions import case_when, is_in
from tallyport.functions.text import has_digits, matches

# Filter predicates for the trade fact table.
IS_OFFICIAL = f"perspective_key = {OFFICIAL}"
IS_MIRROR = f"perspective_key = {MIRROR}"
IS_BILATERAL = f"partner_code_src <> '{WORLD}'"


def is_country_code(text: str) -> str:
    return has_digits(text, 1, 3)


def is_product_code(text: str) -> str:
    return has_digits(text, 6)


def opposite_flow(flow_key: str) -> str:
    """Return the flow from the partner country's perspective by swapping export and import."""
    return f"IF({flow_key} = {EXPORT}, {IMPORT}, {EXPORT})"


# A fact row's flow from the home country's perspective, regardless of the reporter.
HOME_FLOW = f"IF({IS_OFFICIAL}, flow_key, {opposite_flow('flow_key')})"


def direction_to_flow_key(direction: str) -> str:
    """Map ``EXPORT`` or ``IMPORT`` (case-insensitive) to its flow key; null otherwise."""
    return case_when(
        {
            matches(direction, "(?iu)export"): EXPORT,
            matches(direction, "(?iu)import"): IMPORT,
        }
    )


def flow_total(amount: str, flow_key: int) -> str:
    """Build an aggregate that sums ``amount`` for one flow; 0 if the flow is absent."""
    return f"sum(IF(flow_key = {flow_key}, {amount}, 0))"


def transport_route(sub_region: str) -> str:
    routes = {
        is_in(sub_region, sub_regions): route for route, sub_regions in ROUTES.items()
    }
    return case_when(routes, UNKNOWN_ROUTE)


def discrepancy_level(
    home: str, mirror: str, thresholds: tuple[float, float] = DISCREPANCY_THRESHOLDS
) -> str:
    """Classify the home vs. mirror discrepancy, avoiding division to keep thresholds exact."""
    low, moderate = thresholds
    return case_when(
        {
            f"{home} IS NULL": "MISSING_VN_REPORTED",
            f"{mirror} IS NULL": "MISSING_MIRROR",
            f"{home} = 0": "HIGH",
            f"abs({mirror} - {home}) * 100 <= abs({home}) * {low}": "LOW",
            f"abs({mirror} - {home}) * 100 <= abs({home}) * {moderate}": "MODERATE",
        },
        "HIGH",
    )
