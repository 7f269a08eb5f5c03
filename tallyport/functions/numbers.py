"""SQL expressions for lenient numeric parsing and exact rounding."""

from tallyport.functions.text import matches

# Casts validate numeric syntax but are too permissive: they accept NaN, tabs, non-ASCII digits,
# and exponents that would take hours to expand.
_NUMBER_PATTERN = "[-+.0-9 ]++(?:[eE][-+]?0*[0-9]{1,4} *)?"


def number(text: str, sql_type: str = "DECIMAL(18,3)") -> str:
    """Parse plain or scientific notation, rounding half up; null on invalid input or overflow."""
    return f"IF({matches(text, _NUMBER_PATTERN)}, try_cast({text} AS {sql_type}), NULL)"


def finite_double(text: str) -> str:
    """Parse ``text`` like ``number``, but as a double; null if the value is not finite."""
    is_finite = f"abs(try_cast({text} AS DOUBLE)) < double('Infinity')"
    return f"IF({is_finite}, {number(text, 'DOUBLE')}, NULL)"


def cast_usd(amount: str) -> str:
    """Cast a monetary amount to the decimal type used by all reports."""
    return f"CAST({amount} AS DECIMAL(28,3))"


def rounded_ratio(dividend: str, divisor: str, places: int, precision: int = 28) -> str:
    """Round the exact quotient half up to at most five decimal places; null if the divisor is 0.

    Spark rounds a high-precision decimal quotient to six places, so rounding it again can cause a
    double-rounding error. Subtracting the remainder first truncates the quotient at one extra
    decimal place, which avoids this.
    """
    scale_factor = f"{10 ** (places + 1)}BD"
    scaled = f"({dividend}) * {scale_factor}"
    truncated = f"try_divide({scaled} - try_mod({scaled}, {divisor}), {divisor})"
    return f"CAST({truncated} / {scale_factor} AS DECIMAL({precision},{places}))"


def percent(part: str, total: str, places: int = 2, precision: int = 28) -> str:
    """Return ``part`` as an exactly rounded percentage of ``total``; null if ``total`` is 0."""
    return rounded_ratio(f"({part}) * 100", total, places, precision)


def format_percent(value: str) -> str:
    """Format a percentage for display, e.g. ``12.50%``; null becomes an empty string."""
    return f"coalesce(concat(string(try_cast({value} AS DECIMAL(38,2))), '%'), '')"


def to_millions(amount: str) -> str:
    """Convert ``amount`` to millions, rounded to two decimal places."""
    return rounded_ratio(amount, "1000000", 2)


def safe_divide(dividend: str, divisor: str, times: int = 1) -> str:
    """Return the unrounded quotient multiplied by ``times`` as a double; null if dividing by 0."""
    return f"try_divide({times} * double({dividend}), double({divisor}))"


def to_stable_decimal(value: str) -> str:
    """Cast a double to a decimal, removing floating-point noise before threshold comparisons."""
    return f"CAST({value} AS DECIMAL(38,9))"
