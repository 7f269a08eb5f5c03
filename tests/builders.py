"""Builders for small test input tables. All names, codes and values are synthetic."""

import json
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyport.schemas import TABLE_SCHEMAS, parse_column_types
from tallyport.sources.workspace import Workspace

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

WORLD_KEY = 1


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Apply the table's schema to ``rows``. Missing fields are null; a leading ID auto-increments."""
    columns = {}
    for position, (column, dtype) in enumerate(
        parse_column_types(TABLE_SCHEMAS[table_name]).items()
    ):
        is_id = position == 0 and dtype == "bigint"
        values = [
            row.get(column, n if is_id else None) for n, row in enumerate(rows, start=1)
        ]
        if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype):
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[column] = pa.array(
                decimals, pa.decimal128(int(decimal_match[1]), int(decimal_match[2]))
            )
        else:
            columns[column] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    assert set(tables) <= set(TABLE_SCHEMAS)
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in set(TABLE_SCHEMAS) - {"dim_date", "dim_audit"}:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples sorted with nulls last, or as scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def list_data_files(workspace: Workspace, table_name: str) -> set[Path]:
    """Return the paths of a table's current Parquet files, relative to its directory."""
    table_dir = Path(workspace.location(table_name).removeprefix("file:"))
    return {path.relative_to(table_dir) for path in table_dir.rglob("*.parquet")}


def make_timestamp(day_offset: int) -> datetime:
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=day_offset)


def country_code(partner_key: int) -> str:
    return "0" if partner_key == WORLD_KEY else str(100 + partner_key)


def product_code(commodity_key: int) -> str:
    return f"{commodity_key:06d}"


def make_partner(key: int, **fields) -> dict:
    return {
        "partner_key": key,
        "partner_code": country_code(key),
        "partner_name": f"Land {key}",
        "iso3": f"X{key:02d}",
        "is_aggregate": key == WORLD_KEY,
        "is_home": False,
        "has_fta": False,
        **fields,
    }


def make_partners(count: int) -> list[dict]:
    """Build partner rows for World and ``count`` countries, with country keys starting at 2."""
    return [make_partner(key) for key in range(1, count + 2)]


def make_product(key: int, **fields) -> dict:
    return {
        "commodity_key": key,
        "hs6": product_code(key),
        "name_en": f"Good {key}",
        **fields,
    }


def official(value, date=202301, partner=2, product=1, flow=1, **fields) -> dict:
    """Build a trade fact row reported by the home country."""
    return {
        "date_key": date,
        "partner_key": partner,
        "commodity_key": product,
        "flow_key": flow,
        "perspective_key": 1,
        "batch_id": "stored",
        "primary_value_usd": value,
        "hs6_reported": product_code(product),
        "reporter_code": "704",
        "partner_code_src": country_code(partner),
        "is_aggregate_partner": partner == WORLD_KEY,
        "year": date // 100,
        "month": date % 100,
        **fields,
    }


def mirrored(value, date=202301, partner=2, product=1, flow=1, **fields) -> dict:
    """Build a partner-reported mirror row. ``flow`` is from the home country's perspective."""
    return official(value, date, partner, product, 3 - flow) | {
        "perspective_key": 2,
        "reporter_code": country_code(partner),
        "partner_code_src": "704",
        "mirror_role": "RECON_VN_EXPORT",
        "is_reported": True,
        **fields,
    }


def rate(
    pct, lines=1, year=2020, partner=WORLD_KEY, product=1, combo="VN_IMPORT_MFN"
) -> dict:
    return {
        "date_key": year * 100,
        "partner_key": partner,
        "commodity_key": product,
        "tariff_type_key": 2 if combo.endswith("PREF") else 1,
        "combo_code": combo,
        "ad_valorem_pct": pct,
        "total_lines": lines,
    }


def make_landing_line(value="100", staging_file="core", **fields) -> dict:
    """Build a valid landing row for partner 2 and product 1."""
    is_mirror = staging_file == "mirror"
    return {
        "staging_file": staging_file,
        "batch_id": "landed",
        "period": "202301",
        "flow_code": "M" if is_mirror else "X",
        "reporter_code": "102" if is_mirror else "704",
        "partner_code": "704" if is_mirror else "102",
        "hs6": "000001",
        "primary_value_usd": value,
        "mirror_role": "RECON_VN_EXPORT" if is_mirror else None,
        "extracted_at": "2025-03-01T00:00:00+00:00",
        **fields,
    }


def make_trade_record(value=100, **fields) -> dict:
    """Build a raw trade record for partner 2 and product 1."""
    return {
        "period": "202301",
        "partnerCode": 102,
        "cmdCode": "000001",
        "primaryValue": value,
        **fields,
    }


def make_saved_file(name: str, body, saved: int = 0, **fields) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "file_name": f"{name}.json",
        "saved_at": make_timestamp(saved),
        "body": text,
        **fields,
    }


def make_trade_batch(name: str, *records, saved: int = 0, **fields) -> dict:
    """Build a saved trade batch, deriving its envelope from ``name`` (``TYPE_SCOPE_YEAR_LIST``).

    ``SCOPE`` is the reporter for mirror batches and the flow otherwise.
    """
    batch_type, scope, year, _ = name.split("_")
    envelope = {
        "batch_id": name,
        "reporter" if batch_type == "mir" else "flow": scope,
        "year": int(year),
    }
    return make_saved_file(name, envelope | {"rows_raw": records}, saved, **fields)


def answer(feed: str, request: str, body, fetched: int = 0, **fields) -> dict:
    return {
        "feed": feed,
        "request": request,
        "combo_type": "VN_IMPORT_MFN" if feed == "tariff" else None,
        "status": "OK",
        "fetched_at": make_timestamp(fetched),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **fields,
    }


def make_tariff_xml(*observations: dict, prefix: str = "", **series) -> str:
    """Build a single-series SDMX document, by default the home country's MFN rate for product 1."""

    def format_attributes(attrs: dict) -> str:
        return "".join(
            f' {name}="{value}"' for name, value in attrs.items() if value is not None
        )

    defaults = {
        "REPORTER": 704,
        "PARTNER": "000",
        "PRODUCTCODE": "000001",
        "TARIFFTYPE": "MFN",
    }
    series = defaults | series
    content = "".join(
        f"<{prefix}Obs{format_attributes(attrs)}/>" for attrs in observations
    )
    return (
        '<?xml version="1.0"?><m:Data xmlns:m="urn:m" xmlns:d="urn:d"><m:DataSet>'
        f"<{prefix}Series{format_attributes(series)}>{content}</{prefix}Series></m:DataSet></m:Data>"
    )


def make_observation(value="5", year=2020, **attributes) -> dict:
    return {"TIME_PERIOD": year, "OBS_VALUE": value, **attributes}


def make_macro_record(value=1.5, **fields) -> dict:
    return {
        "indicator": {"id": "NY.GDP.MKTP.CD", "value": "GDP"},
        "country": {"id": "XB", "value": "Land 2"},
        "countryiso3code": "X02",
        "date": "2020",
        "value": value,
        **fields,
    }


def make_annual_total(value, year=2023, fetched: int = 0, **fields) -> dict:
    return {
        "hs6": "000001",
        "flow_code": "X",
        "year": year,
        "ok": True,
        "value_usd": value,
        "fetched_at": make_timestamp(fetched),
        **fields,
    }


def make_case(**fields) -> dict:
    return {
        "direction": "EXPORT",
        "period": "202301",
        "partner_code": "102",
        "hs6": "000001",
        "api_ok": True,
        **fields,
    }


def make_probe(name: str, feed: str | None, sample=None, **fields) -> dict:
    return {
        "test_name": name,
        "feed": feed,
        "tested_at": make_timestamp(0),
        "ok": "True",
        "row_count": "1",
        "url": "https://feed.example/",
        "sample_json": (
            sample if sample is None or isinstance(sample, str) else json.dumps(sample)
        ),
        **fields,
    }
