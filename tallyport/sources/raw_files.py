"""Read an on-disk download cache into the ``trade_batches`` and ``feed_responses`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.periods import parse_utc_timestamp
from tallyport.sources.tariff_xml import ATTRIBUTES

_OBSERVATIONS_SCHEMA = (
    f"ARRAY<STRUCT<{', '.join(f'{name}: STRING' for name in ATTRIBUTES)}>>"
)
_XML_ATTRIBUTES_SCHEMA = (
    f"ARRAY<STRUCT<{', '.join(f'_{name}: STRING' for name in ATTRIBUTES)}>>"
)


def read_trade_files(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Read each JSON file under ``cache_dir`` as one row of ``trade_batches``."""
    return _files(spark, cache_dir, "saved_at").selectExpr(
        "id AS file_id", "file_name", "received_at AS saved_at", "body"
    )


def read_tariff_files(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Read cached ``{combo, type, status, fetched_at, records}`` files as ``feed_responses``.

    The cache stores each response's observations rather than its XML, so the XML is rebuilt.
    Cached and live responses can then share the same downstream processing.
    """
    observations_expr = f"CAST({_variant_field_expr('$.records', _OBSERVATIONS_SCHEMA)} AS {_XML_ATTRIBUTES_SCHEMA})"
    response_expr = f"named_struct('DataSet', named_struct('Series', named_struct('Obs', {observations_expr})))"
    return _read_cached_responses(spark, cache_dir).selectExpr(
        "id AS response_id",
        "'tariff' AS feed",
        "stem AS request",
        f"{_variant_field_expr('$.type')} AS combo_type",
        f"coalesce({_variant_field_expr('$.status')}, 'OK') AS status",
        "received_at AS fetched_at",
        f"IF(document IS NULL, body, to_xml({response_expr})) AS body",
    )


def read_macro_files(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Read cached ``{fetched_at, meta, rows}`` files or raw responses as ``feed_responses``."""
    meta_expr, rows_expr = (
        f"to_json({_variant_field_expr(path, 'VARIANT')})"
        for path in ("$.meta", "$.rows")
    )
    return _read_cached_responses(spark, cache_dir).selectExpr(
        "id AS response_id",
        "'macro' AS feed",
        "stem AS request",
        "string(NULL) AS combo_type",
        "'OK' AS status",
        "received_at AS fetched_at",
        f"coalesce(concat('[', coalesce({meta_expr}, 'null'), ',', {rows_expr}, ']'), body) AS body",
    )


def _variant_field_expr(path: str, sql_type: str = "STRING") -> str:
    return f"try_variant_get(document, '{path}', '{sql_type}')"


def _files(spark: SparkSession, cache_dir: str, timestamp_field: str) -> DataFrame:
    """Read one row per file. The ID hashes path and content, so a revision is a new delivery."""
    timestamp_expr = parse_utc_timestamp(
        f"get_json_object(string(content), '$.{timestamp_field}')"
    )
    return spark.read.load(
        str(cache_dir), "binaryFile", pathGlobFilter="*.json", recursiveFileLookup=True
    ).selectExpr(
        "xxhash64(path, content) AS id",
        "substring_index(path, '/', -1) AS file_name",
        f"coalesce({timestamp_expr}, modificationTime) AS received_at",
        "string(content) AS body",
    )


def _read_cached_responses(spark: SparkSession, cache_dir: str) -> DataFrame:
    files = _files(spark, cache_dir, "fetched_at").filter(
        "NOT startswith(file_name, 'manifest')"
    )
    return files.selectExpr(
        "*",
        r"regexp_replace(file_name, r'\.json\z', '') AS stem",
        "try_parse_json(body) AS document",
    )
