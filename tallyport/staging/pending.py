"""List the requests required by the product and market scope, and flag those still pending."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from tallyport.domain import (
    ANCHOR,
    FLOW_CODES,
    HOME,
    HOME_GENERAL,
    HOME_PREFERENTIAL,
    MARKET_GENERAL,
    TARIFF_WORLD_CODE,
    YEARS,
)
from tallyport.functions.expressions import case_when, sql_literals, named_columns
from tallyport.operators.frames import inline_table, union_by_name
from tallyport.sources.deliveries import (
    get_feed_deliveries,
    get_file_deliveries,
    get_latest_delivery_ids,
)
from tallyport.sources.trade_json import is_batch_of, parse_manifests


def plan_home_batches(
    commodities: DataFrame,
    trade_batches: DataFrame,
    years: Iterable[int] = YEARS,
    force: bool = False,
) -> DataFrame:
    """Return every in-scope home-country batch with its request hash and fetch status.

    A batch is current if its file exists and its code list's manifest has the same hash.
    Collecting a list's codes for hashing is safe: there are at most a million six-digit codes.
    """
    expected_batches = (
        commodities.filter("code_list IS NOT NULL")
        .groupBy("code_list")
        .agg(*named_columns(codes="array_join(sort_array(collect_list(hs6)), ',')"))
        .selectExpr(
            "*", f"explode(array({sql_literals(FLOW_CODES.values())})) AS flow_code"
        )
        .selectExpr("*", f"explode(array({sql_literals(years)})) AS year")
        .selectExpr(
            "concat_ws('_', 'vn', flow_code, year, code_list) AS batch_id",
            "code_list",
            "flow_code",
            "year",
            "left(sha1(concat_ws('|', flow_code, year, codes)), 16) AS sha",
            "concat('manifest_', code_list, '.json') AS manifest",
            "concat(batch_id, '.json') AS file_name",
        )
    )
    files = get_file_deliveries(trade_batches)
    manifests = files.filter("startswith(name, 'manifest_')")
    manifest_entries = parse_manifests(
        manifests.join(get_latest_delivery_ids(manifests), "delivery_id", "left_semi")
    ).selectExpr(
        "name AS manifest", "batch_id", "sha AS listed_sha", "true AS is_listed"
    )
    saved_files = files.filter(is_batch_of("core")).selectExpr(
        "name AS file_name", "true AS is_saved"
    )
    status_expr = case_when(
        {
            "is_listed IS NULL": "NEW",
            "NOT (listed_sha <=> sha)": "CHANGED",
            "is_saved IS NULL": "FILE_MISSING",
        },
        "CURRENT",
    )
    return (
        expected_batches.join(manifest_entries, ["manifest", "batch_id"], "left")
        .join(saved_files.distinct(), "file_name", "left")
        .selectExpr(
            "batch_id",
            "code_list",
            "flow_code",
            "year",
            "sha",
            f"{status_expr} AS status",
            f"{force} OR status <> 'CURRENT' AS pending",
        )
    )


def tariff_requests(
    commodities: DataFrame,
    countries: DataFrame,
    feed_responses: DataFrame,
    anchors: Collection[tuple[str, str, str]] = (),
) -> DataFrame:
    """Return every in-scope tariff request, flagging those that still need to be fetched.

    Imported products need the home country's general rate and its preferential rate for each
    tier-1 market. Exported products need each market's general rate under both old and new HS
    codes. Failed requests remain pending so that they are retried.
    ``anchors`` are extra ``(reporter, partner, product)`` requests, added if not already in scope.
    """
    markets = (
        countries.filter("tier = 1")
        .agg(*named_columns(codes="collect_list(country_code)"))
        .scalar()
    )
    import_products = commodities.filter("side IN ('IMPORT', 'BOTH')").select("hs6")
    export_products = (
        commodities.filter("side IN ('EXPORT', 'BOTH')")
        .selectExpr("explode(array(hs6, coalesce(old_hs6, hs6))) AS hs6")
        .distinct()
    )

    def build_requests(
        products: DataFrame, combo_type: str, reporter_expr: str, partner_expr: str
    ) -> DataFrame:
        return products.withColumn("markets", markets).selectExpr(
            f"'{combo_type}' AS combo_type",
            f"{reporter_expr} AS reporter_code",
            f"{partner_expr} AS partner_code",
            "hs6",
        )

    requests = union_by_name(
        build_requests(
            import_products, HOME_GENERAL, f"'{HOME}'", f"'{TARIFF_WORLD_CODE}'"
        ),
        build_requests(
            import_products, HOME_PREFERENTIAL, f"'{HOME}'", "explode(markets)"
        ),
        build_requests(
            export_products,
            MARKET_GENERAL,
            "explode(markets)",
            f"'{TARIFF_WORLD_CODE}'",
        ),
    )
    if anchors:
        schema = "reporter_code string, partner_code string, hs6 string"
        anchors_df = inline_table(
            commodities.sparkSession, schema, sorted(set(anchors))
        )
        missing_anchors = anchors_df.join(requests, anchors_df.columns, "left_anti")
        requests = union_by_name(
            requests, missing_anchors.selectExpr(f"'{ANCHOR}' AS combo_type", "*")
        )
    requests = requests.selectExpr(
        "*", "concat_ws('_', reporter_code, partner_code, hs6) AS name"
    )
    latest_statuses = (
        get_feed_deliveries(feed_responses, "tariff")
        .groupBy("name")
        .agg(
            *named_columns(
                last_status="max_by(status, struct(received_at, delivery_id))"
            )
        )
    )
    return requests.join(latest_statuses, "name", "left").selectExpr(
        "combo_type",
        "reporter_code",
        "partner_code",
        "hs6",
        "name AS request",
        "last_status",
        "(last_status IN ('OK', 'NO_DATA')) IS NOT TRUE AS pending",
    )
