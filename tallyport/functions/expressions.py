"""Helpers for building SQL expression strings: literals, lookups and CASE expressions."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: Any) -> str:
    """Format a Python string, number, boolean or ``None`` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return str(value)


def sql_literals(values: Iterable[Any]) -> str:
    """Format ``values`` as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``agg``, ``select`` or ``observe``, each aliased to its keyword."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def is_in(value: str, choices: Iterable[Any]) -> str:
    """Build an ``IN`` predicate on ``value``, or ``false`` if ``choices`` is empty."""
    in_list = sql_literals(choices)
    return f"({value} IN ({in_list}))" if in_list else "false"


def case_when(rules: Mapping[str, Any], otherwise: Any = None) -> str:
    """Build a CASE expression that returns the label of the first true condition in ``rules``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for condition, label in rules.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def lookup(value: str, mapping: Mapping[Any, Any], otherwise: Any = None) -> str:
    """Build a CASE expression that looks up ``value`` in a small, static ``mapping``."""
    return case_when(
        {f"{value} = {literal(key)}": result for key, result in mapping.items()},
        otherwise,
    )


def reverse_lookup(value: str, mapping: Mapping[Any, Any]) -> str:
    """Build a CASE expression that returns the key for ``value`` in ``mapping``, or null."""
    return lookup(value, {code: key for key, code in mapping.items()})
