"""Parse saved tariff responses: SDMX documents with data in ``Series`` and ``Obs`` attributes."""

from pyspark.sql import DataFrame

from tallyport.domain import FIRST_YEAR
from tallyport.functions.documents import ends_with_root
from tallyport.functions.numbers import number
from tallyport.functions.text import has_digits

# Mappings from staging column to source SDMX attribute.
CODE_ATTRIBUTES = {
    "reporter_code": "REPORTER",
    "partner_code": "PARTNER",
    "hs6": "PRODUCTCODE",
    "tariff_type": "TARIFFTYPE",
    "measure": "OBS_VALUE_MEASURE",
    "nomenclature": "NOMENCODE",
}
RATE_ATTRIBUTES = {
    "rate_pct": "OBS_VALUE",
    "min_rate": "MIN_RATE",
    "max_rate": "MAX_RATE",
}
LINE_COUNT_ATTRIBUTES = {
    "total_lines": "TOTALNOOFLINES",
    "pref_lines": "NBR_PREF_LINES",
    "mfn_lines": "NBR_MFN_LINES",
}
ATTRIBUTES = [
    *CODE_ATTRIBUTES.values(),
    *RATE_ATTRIBUTES.values(),
    *LINE_COUNT_ATTRIBUTES.values(),
    "TIME_PERIOD",
    "DATATYPE",
]

_ATTRIBUTE_FIELDS_DDL = ", ".join(f"_{attribute}: STRING" for attribute in ATTRIBUTES)
DOCUMENT_SCHEMA = f"""STRUCT<
    DataSet: ARRAY<STRUCT<Series: ARRAY<STRUCT<{_ATTRIBUTE_FIELDS_DDL}, Obs: ARRAY<STRUCT<{_ATTRIBUTE_FIELDS_DDL}>>>>>>,
    _corrupt_record: STRING>"""

# Spark matches tags by qualified name, so strip namespace prefixes before parsing.
_STRIP_NAMESPACES_EXPR = r"regexp_replace(body, r'(</?)[^\s<>/:!?]++:', '$1')"


def parse_tariffs(deliveries: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Parse deliveries into one row per ``Obs``, filling missing attributes from its ``Series``.

    An observation is staged if it has a value and its period is a four-digit year no earlier
    than ``first_year``.
    """
    document_expr = (
        f"from_xml({_STRIP_NAMESPACES_EXPR}, '{DOCUMENT_SCHEMA}', "
        "map('ignoreSurroundingSpaces', 'false', 'columnNameOfCorruptRecord', '_corrupt_record'))"
    )
    is_malformed = (
        "status = 'OK' AND (document IS NULL OR document._corrupt_record IS NOT NULL)"
    )
    observations = (
        deliveries.selectExpr(
            "*",
            f"IF(status = 'OK' AND {ends_with_root('body')}, {document_expr}, NULL) AS document",
        )
        .selectExpr(
            "delivery_id",
            "name",
            "received_at",
            f"IF({is_malformed}, 'UNREADABLE', status) AS status",
            f"IF({is_malformed}, body, NULL) AS unreadable_body",
            "combo_type",
            f"IF({is_malformed}, NULL, flatten(array_compact(document.DataSet.Series))) AS series",
        )
        .selectExpr("* EXCEPT (series)", "inline_outer(series)")
        .selectExpr("* EXCEPT (Obs)", "posexplode_outer(Obs) AS (record_no, own)")
        .selectExpr(
            "*", *[f"coalesce(own._{name}, _{name}) AS {name}" for name in ATTRIBUTES]
        )
    )
    year_expr = (
        f"IF({has_digits('TIME_PERIOD', 4)}, try_cast(TIME_PERIOD AS INT), NULL)"
    )
    return observations.selectExpr(
        "delivery_id",
        "name",
        "received_at",
        "status",
        "unreadable_body",
        "record_no",
        f"(OBS_VALUE NOT IN ('', '.') AND {year_expr} >= {first_year}) IS TRUE AS is_staged",
        "combo_type",
        f"{year_expr} AS year",
        "coalesce(DATATYPE, 'Reported') AS datatype",
        *[
            f"coalesce({name}, '') AS {column}"
            for column, name in CODE_ATTRIBUTES.items()
        ],
        *[
            f"{number(name, 'DECIMAL(9,4)')} AS {column}"
            for column, name in RATE_ATTRIBUTES.items()
        ],
        *[
            f"try_cast({name} AS INT) AS {column}"
            for column, name in LINE_COUNT_ATTRIBUTES.items()
        ],
    )
