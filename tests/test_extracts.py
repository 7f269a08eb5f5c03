import csv
import hashlib
import json
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from tallyport.operators import layout
from tallyport.plans import extract, land
from tallyport.sources.staging_csv import CSV_LAYOUTS
from tallyport.sources.workspace import Workspace, read_input
from tallyport.staging.queries import plan_pending_batches, plan_tariff_requests
from tallyport.staging.rows import stage_tariffs
from tests.builders import (
    make_annual_total,
    answer,
    make_trade_batch,
    make_case,
    make_landing_line,
    make_macro_record,
    make_observation,
    make_product,
    make_trade_record,
    make_saved_file,
    make_tariff_xml,
    values,
)


def read_csv_rows(workspace: Workspace, name: str) -> list[dict]:
    directory = workspace.location(name)
    rows = []
    for path in sorted(Path(directory.removeprefix("file:")).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_observations_inherit_series_attributes(spark, given):
    document = make_tariff_xml(
        make_observation("17.2", 2015),
        make_observation("20", 2001),
        make_observation(".", 2016),
        make_observation("n/a", 2017, TARIFFTYPE="PREF"),
        prefix="d:",
    )
    # The other two documents are malformed on purpose.
    bodies = [document, document[:-3], document + "junk"]
    data = given(
        feed_responses=[answer("tariff", str(n), body) for n, body in enumerate(bodies)]
    )
    staged_df = stage_tariffs(read_input(spark, data, "feed_responses"))
    assert values(
        staged_df, "year", "partner_code", "tariff_type", "rate_pct", "datatype"
    ) == [
        (2015, "000", "MFN", Decimal("17.2"), "Reported"),
        (2017, "000", "PREF", None, "Reported"),
    ]


def test_home_extract_writes_staging_quarantine_and_evidence(spark, given, work):
    files = [
        make_trade_batch(
            "vn_X_2023_L1", make_trade_record(100), make_trade_record(7, partnerCode=0)
        ),
        make_saved_file("vn_bad", "{"),
    ]
    data = given(
        trade_batches=files,
        mirror_cases=[make_case(vn_anchor_usd=100), make_case(vn_anchor_usd=99)],
    )
    assert extract.extract_home_trade(spark, data, work).count() == 2

    workspace = Workspace(spark, data, work)
    rows = read_csv_rows(workspace, "staging/core")
    assert list(rows[0]) == CSV_LAYOUTS["core"]
    assert [row["is_aggregate_partner"] for row in rows] == ["False", "True"]
    assert rows[0]["extracted_at"] == "2025-01-01T00:00:00+00:00"
    assert values(workspace.read("quarantine/core_files"), "name", "body") == [
        ("vn_bad.json", "{")
    ]
    log_df = workspace.read("evidence/core_log")
    assert values(log_df, "status", "staged_rows") == [("OK", 2), ("UNREADABLE", 0)]
    assert values(workspace.read("evidence/core_validations"), "status") == [
        "MATCH",
        "MISMATCH",
    ]
    assert workspace.last_report("core_validations")["outcome"] == "WARN"


@pytest.mark.parametrize("force", [False, True])
def test_older_delivery_does_not_overwrite_newer_delivery(spark, given, work, force):
    newer = given(
        trade_batches=[
            make_trade_batch("vn_X_2023_L1", make_trade_record(200), saved=9, file_id=1)
        ]
    )
    older = given(
        trade_batches=[
            make_trade_batch("vn_X_2023_L1", make_trade_record(100), saved=1, file_id=2)
        ]
    )
    extract.extract_home_trade(spark, newer, work)
    staged_df = extract.extract_home_trade(spark, older, work, force=force)
    assert values(staged_df, "primary_value_usd") == [200]
    assert spark.read.csv(f"{work}/staging/core", header=True).count() == 1


@pytest.mark.parametrize("broadcast_limit", [0, 1, 9])
def test_large_extract_returns_same_rows_for_any_broadcast_limit(
    spark, given, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(layout, "is_small_scan", lambda df: False)
    monkeypatch.setattr(layout, "MAX_BROADCAST_IDS", broadcast_limit)
    files = [
        make_trade_batch(f"vn_X_202{n // 2}_L1", make_trade_record(n), saved=n)
        for n in range(3)
    ]
    staged_df = extract.extract_home_trade(spark, given(trade_batches=files))
    assert values(staged_df, "primary_value_usd") == [1, 2]


def test_mirror_extract_filters_by_year_and_reporter_and_preserves_earlier_runs(
    spark, given, work
):
    batch_ids = ["mir_102_2022_L1", "mir_102_2023_L1", "mir_103_2023_L1"]
    data = given(
        trade_batches=[
            make_trade_batch(batch_id, make_trade_record()) for batch_id in batch_ids
        ]
    )
    first_run_df = extract.extract_mirror_trade(
        spark, data, work, years=[2023], reporters=["102"]
    )
    assert values(first_run_df, "batch_id") == [batch_ids[1]]
    second_run_df = extract.extract_mirror_trade(spark, data, work, years=[2022])
    assert values(second_run_df, "batch_id") == batch_ids[:2]


def test_bridge_extract_reconciles_monthly_world_totals_with_annual_total(
    spark, given, work
):
    monthly_records = [
        make_trade_record(50, period=f"20210{n}", partnerCode=0, cmdCode="900001")
        for n in (1, 2)
    ]
    data = given(
        trade_batches=[make_trade_batch("vnbr_X_2021_L1", *monthly_records)],
        annual_totals=[make_annual_total(100.5, 2021, hs6="900001")],
    )
    extract.extract_bridge_trade(spark, data, work)
    workspace = Workspace(spark, data, work)
    validations_df = workspace.read("evidence/bridge_validations")
    assert values(validations_df, "status", "tier") == [("WARN_MISMATCH", "ROUNDING")]
    assert not workspace.is_written("staging/core")


def test_tariff_extract_enforces_scope_and_counts_no_data_responses(spark, given, work):
    responses = [
        answer("tariff", "a", make_tariff_xml(make_observation("1"))),
        answer("tariff", "b", None, status="NO_DATA"),
        answer("tariff", "c", make_tariff_xml(make_observation("9")), fetched=-1),
        answer(
            "tariff",
            "c",
            make_tariff_xml(make_observation("2")),
            combo_type="MKT_EXPORT_MFN",
        ),
    ]
    data = given(feed_responses=responses)
    assert values(
        extract.extract_tariffs(spark, data, work, scope="home"), "rate_pct"
    ) == [1]
    report = Workspace(spark, data, work).last_report("extract_tariff")
    assert (report["outcome"], report["no_data"]) == ("PASS", 1)
    with pytest.raises(ValueError, match="scope"):
        extract.extract_tariffs(spark, data, scope="everything")


def test_macro_errors_are_logged_as_failures(spark, given, work):
    bodies = {
        "good": [
            {},
            [
                make_macro_record(),
                make_macro_record(None),
                make_macro_record(date="n.d."),
                7,
            ],
        ],
        "error": [{"message": [{"id": "1"}]}],
        "empty": [{"total": 0}, None],
        "cut": "[{}, [",
    }
    data = given(
        feed_responses=[answer("macro", name, body) for name, body in bodies.items()]
    )
    staged_df = extract.extract_macro(spark, data, work)
    assert values(staged_df, "country_iso3", "value") == [("X02", 1.5)]
    log_df = Workspace(spark, data, work).read("evidence/macro_log")
    assert dict(values(log_df, "name", "status")) == {
        "good": "OK",
        "error": "FAIL",
        "empty": "NO_DATA",
        "cut": "UNREADABLE",
    }


def test_fingerprints_ignore_code_order_and_determine_pending_batches(spark, given):
    def make_entry(year: int) -> dict:
        return {
            "sha": hashlib.sha1(f"X|{year}|000001,000002".encode()).hexdigest()[:16]
        }

    manifest = {
        "vn_X_2015_L1": make_entry(2015),
        "vn_X_2016_L1": make_entry(2016),
        "vn_X_2017_L1": make_entry(1),
    }
    data = given(
        dim_commodity=[
            make_product(2, code_list="L1"),
            make_product(1, code_list="L1"),
            make_product(3),
        ],
        trade_batches=[
            make_saved_file("manifest_L1", manifest),
            make_trade_batch("vn_X_2015_L1"),
        ],
    )
    plan_df = plan_pending_batches(spark, data).filter(
        "flow_code = 'X' AND year < 2019"
    )
    assert values(plan_df, "year", "status", "pending") == [
        (2015, "CURRENT", False),
        (2016, "FILE_MISSING", True),
        (2017, "CHANGED", True),
        (2018, "NEW", True),
    ]
    assert (
        values(plan_pending_batches(spark, data, force=True), "pending") == [True] * 20
    )


def test_mfn_rates_are_requested_without_markets(spark, given):
    plan_df = plan_tariff_requests(
        spark, given(dim_commodity=[make_product(1, side="BOTH")])
    )
    assert values(plan_df, "request", "pending") == [("704_000_000001", True)]


def test_anchor_requests_are_added_unless_already_in_scope(spark, given):
    def get_planned_requests(**tables) -> list:
        plan_df = plan_tariff_requests(spark, given(**tables), with_anchors=True)
        return values(plan_df, "request", "combo_type", "pending")

    mfn_request = "704_000_090111"
    bilateral_request = "704_392_090111"
    assert get_planned_requests() == [
        (mfn_request, "ANCHOR", True),
        (bilateral_request, "ANCHOR", True),
    ]
    assert get_planned_requests(
        dim_commodity=[make_product(1, hs6="090111", side="IMPORT")],
        feed_responses=[
            answer("tariff", bilateral_request, make_tariff_xml(), combo_type="ANCHOR")
        ],
    ) == [(mfn_request, "VN_IMPORT_MFN", True), (bilateral_request, "ANCHOR", False)]


def test_csv_round_trip_preserves_special_characters(spark, given):
    # Generate random strings from characters that commonly break CSV parsers.
    rng = Random(0)
    special_chars = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "\0",
        "\N{BOM}",
        "é",
        "0",
    ]
    texts = [
        "".join(rng.choices(special_chars, k=rng.randrange(6))) for _ in range(5000)
    ]
    lines = [
        make_landing_line(batch_id=text, commodity_desc=text, hs_nomenclature=text)
        for text in texts
    ]
    landing_df = land.land_staging_files(spark, given(trade_landing=lines))
    expected = [
        (n, *[text.strip(" ") or None] * 2) for n, text in enumerate(texts, start=1)
    ]
    assert values(landing_df, "line_id", "batch_id", "commodity_desc") == expected


def test_loads_external_csv_files_with_bom_and_crlf(spark, given, work, tmp_path):
    descriptions = ['a "quoted", name', "two\nlines", "ends in \\", "Ürn"]
    for name, columns in CSV_LAYOUTS.items():
        with (tmp_path / f"{name}.csv").open(
            "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.DictWriter(file, columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(
                {"hs6": "090111", "commodity_desc": text} for text in descriptions
            )
    data = given()
    paths = {name: tmp_path / f"{name}.csv" for name in CSV_LAYOUTS}
    assert (
        values(land.land_csv_files(spark, data, work, **paths), "row_count") == [4] * 5
    )
    # A file with fewer rows than expected is rejected, leaving the previous load intact.
    (tmp_path / "bridge.csv").write_text("")
    with pytest.raises(land.LineCountMismatchError):
        land.land_csv_files(spark, data, work, **paths, expected={"bridge": 4})
    workspace = Workspace(spark, data, work)
    landing_df = workspace.read("trade_landing").filter(
        "staging_file = 'bridge' AND hs6 = '090111'"
    )
    assert [
        text for _, text in values(landing_df, "line_id", "commodity_desc")
    ] == descriptions
