"""SQL expressions for date keys (``YYYYMM`` monthly, ``YYYY00`` annual) and extraction times."""

from tallyport.functions.text import matches


def year_of(date_key: str) -> str:
    return f"int({date_key} DIV 100)"


def month_of(date_key: str) -> str:
    return f"({date_key} % 100)"


def quarter_of(date_key: str) -> str:
    return f"int(({month_of(date_key)} + 2) DIV 3)"


def to_month_index(date_key: str | int) -> str:
    """Convert a date key to a sequential month index, so December and January are adjacent."""
    return f"({year_of(date_key)} * 12 + {month_of(date_key)} - 1)"


def from_month_index(month_index: str) -> str:
    """Convert a month index to a date key; the inverse of ``to_month_index``."""
    return f"int(({month_index}) DIV 12 * 100 + ({month_index}) % 12 + 1)"


def year_label(date_key: str) -> str:
    return f"lpad(string({year_of(date_key)}), 4, '0')"


def month_label(date_key: str) -> str:
    return f"concat({year_label(date_key)}, '-', lpad(string({month_of(date_key)}), 2, '0'))"


def in_year_range(date_key: str, start_year: int, end_year: int) -> str:
    """Build an inclusive year filter on the raw key, so it is pushed down to the Parquet scan."""
    return f"({date_key} BETWEEN {start_year * 100} AND {end_year * 100 + 99})"


def is_valid_period(period: str) -> str:
    """Check whether ``period`` is a valid ``YYYYMM`` string."""
    return matches(period, "[0-9]{4}(?:0[1-9]|1[0-2])")


def period_year(period: str) -> str:
    """Extract the year from a ``period`` string."""
    return f"try_cast(left({period}, 4) AS INT)"


def parse_utc_timestamp(text: str) -> str:
    """Parse the leading ``YYYY-MM-DDTHH:MM:SS`` as UTC, ignoring any suffix; null if invalid."""
    prefix = f"left({text}, 19)"
    is_well_formed = matches(
        prefix, "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    )
    return f"IF({is_well_formed}, try_cast(concat({prefix}, 'Z') AS TIMESTAMP), NULL)"


def format_utc_timestamp(timestamp: str) -> str:
    """Format as ISO 8601 UTC in any session time zone; the inverse of ``parse_utc_timestamp``."""
    utc_timestamp = (
        f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return f"concat(replace(string({utc_timestamp}), ' ', 'T'), '+00:00')"


CALENDAR_YEAR = f"{year_of('date_key')} AS calendar_year"
