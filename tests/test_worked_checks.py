"""Test checks, profiles and dimension loads on small inputs against hand-calculated results."""

from decimal import Decimal

import pytest

from tallyport.catalog import get_entry_points
from tests.builders import (
    WORLD_KEY,
    make_annual_total,
    answer,
    make_case,
    make_landing_line,
    make_macro_record,
    mirrored,
    make_observation,
    official,
    make_partner,
    make_probe,
    make_product,
    rate,
    make_tariff_xml,
    values,
)


@pytest.fixture
def report(spark, given):
    """Provide a helper that runs an entry point on ``tables`` and filters its rows by ``where``."""

    def run_report(name: str, where: str = "true", **tables) -> list[tuple]:
        result_df = get_entry_points()[name](spark, given(**tables)).filter(where)
        return values(result_df, *result_df.columns)

    return run_report


def test_acceptance_anchor_tolerances_are_inclusive(report):
    assert report(
        "acceptance_anchors",
        fact_trade=[official(10001, partner=WORLD_KEY), mirrored(5)],
        annual_totals=[
            make_annual_total(1),
            make_annual_total(10000, fetched=1),
            make_annual_total(7, flow_code="M"),
        ],
        mirror_cases=[
            make_case(mirror_anchor_usd=5.001),
            make_case(mirror_anchor_usd=5.002),
            make_case(),
        ],
    ) == [
        ("V4", "M/000001", 7, 0, "FAIL"),
        ("V4", "X/000001", 10000, 10001, "PASS"),
        ("V5", "1", Decimal("5.001"), 5, "PASS"),
        ("V5", "2", Decimal("5.002"), 5, "FAIL"),
    ]


def test_anchor_band_thresholds_are_inclusive(report):
    totals_by_code = dict(zip("ABCDE", ["1005", "1005.001", "1020", "1020.001", "0"]))
    rows = report(
        "anchor_bands",
        trade_landing=[
            make_landing_line(value, partner_code="0", hs6=code)
            for code, value in totals_by_code.items()
        ],
        annual_totals=[make_annual_total(1000, hs6=code) for code in totals_by_code],
    )
    assert [row[-1] for row in rows] == [
        "MATCH",
        "CLOSE",
        "CLOSE",
        "SOURCE_DIFF",
        "MISSING",
    ]
    assert (rows[0][-2], rows[-1][-2]) == (0.005, None)


def test_trade_anchor_validation_uses_latest_line(report):
    cases = [
        make_case(vn_anchor_usd=100.01, mirror_anchor_usd=1),
        make_case(vn_anchor_usd=100.011),
    ]
    rows = report(
        "validate_trade_anchors",
        mirror_cases=cases,
        trade_landing=[make_landing_line("1"), make_landing_line()],
    )
    assert rows == [
        (1, "HOME", Decimal("100.01"), 100, "MATCH"),
        (1, "MIRROR", 1, None, "MISSING_IN_MIRROR"),
        (2, "HOME", Decimal("100.011"), 100, "MISMATCH"),
    ]


def test_tariff_and_macro_anchors(report):
    url = "https://feed.example/reporter/704/partner/000/product/000001/year/2020"
    tariff_samples = [
        {"obs": {"TARIFFTYPE": tariff_type, "OBS_VALUE": pct}}
        for tariff_type, pct in [("MFN", "5.001"), ("MFN", "5.0011"), ("PREF", "5")]
    ]
    macro_sample = {
        "countryiso3code": "X02",
        "indicator": "NY.GDP.MKTP.CD",
        "date": "2020",
    }
    tables = {
        "feed_responses": [
            answer("tariff", "rates", make_tariff_xml(make_observation("5"))),
            answer("macro", "gdp", [{}, [make_macro_record(1005)]]),
        ],
        "probe_results": [
            *[make_probe("", "tariff", sample, url=url) for sample in tariff_samples],
            *[
                make_probe("", "macro", macro_sample | {"value": value})
                for value in (0, 500, 1000)
            ],
            make_probe("", "macro", macro_sample | {"date": "2021", "value": 1}),
        ],
    }
    tariff_results = report("validate_tariff_anchors", **tables)
    assert [row[-2:] for row in tariff_results] == [
        (5, "MATCH"),
        (5, "MISMATCH"),
        (None, "MISSING"),
    ]
    assert [row[2:] for row in report("validate_macro_revisions", **tables)] == [
        (2020, 500, 1005, 1.01, "WARN_REVISION"),
        (2020, 1000, 1005, 0.005, "MATCH"),
        (2021, 1, None, None, "MISSING"),
    ]


def test_staging_profiles_count_lines_and_valid_months(report):
    lines = [
        *[make_landing_line(year="2023")] * 2,
        make_landing_line(period="202313"),
        make_landing_line(staging_file="mirror", is_reported="FALSE"),
        make_landing_line(staging_file="mirror", period="202302", mirror_role=" "),
    ]
    assert report("extract_coverage", trade_landing=lines) == [
        ("core", "CODE", None, None, "000001", 3, 1),
        ("core", "FLOW_YEAR", "X", "2023", None, 2, 1),
        ("core", "FLOW_YEAR", "X", None, None, 1, 0),
        ("core", "TOTAL", None, None, None, 3, 1),
    ]
    assert report("mirror_coverage", trade_landing=lines) == [
        ("BATCH", None, None, None, "landed", 2, 2),
        ("INFO_EXTRA", None, None, None, None, 0, 0),
        ("RECON", "102", "RECON_VN_EXPORT", None, None, 1, 1),
        ("RECON", "102", None, None, None, 1, 1),
    ]
    assert report("estimated_share_mirror", trade_landing=lines) == [
        ("RECON", "ALL", 2, 1, 50, "KEEP_ALL"),
        ("REPORTER", "102", 2, 1, 50, None),
        ("ROLE", "?", 1, 0, 0, None),
        ("ROLE", "RECON_VN_EXPORT", 1, 1, 100, None),
    ]


def test_tariff_coverage_counts_malformed_response_as_ok_without_rows(report):
    responses = [
        answer(
            "tariff",
            "a",
            make_tariff_xml(make_observation(year=2016), make_observation()),
        ),
        answer("tariff", "b", "<cut"),
        answer("tariff", "c", None, status="NO_DATA", combo_type=None),
    ]
    assert report("tariff_coverage", "request IS NULL", feed_responses=responses) == [
        ("TOTAL", None, None, 3, 2, 1, 2, 2016, 2020),
        ("TYPE", "VN_IMPORT_MFN", None, 2, 2, 0, 2, 2016, 2020),
        ("TYPE", None, None, 1, 0, 1, 0, None, None),
    ]


def test_source_freshness_and_calendar_coverage(report):
    facts = {
        "fact_trade": [mirrored(0, 202402), mirrored(1, 202201, partner=3)],
        "fact_tariff": [rate(None, year=2022), rate(0)],
    }
    assert report("source_freshness", **facts) == [
        ("PARTNER_MIRROR", 2, 202402, 0, 1, True),
        ("PARTNER_MIRROR", 3, 202201, 2, 0, False),
        ("PARTNER_MIRROR", None, 202402, 0, 1, True),
        ("TARIFF_MFN", 1, 202000, 4, 0, False),
        ("TARIFF_MFN", None, 202000, 4, 0, False),
    ]
    date_keys = [row[0] for row in report("calendar_coverage", **facts)]
    assert date_keys == [
        year * 100 + month for year in range(2020, 2025) for month in range(13)
    ]


def test_availability_matrix_and_scope_recommendations(report):
    probes = [
        make_probe("a Monthly 2020M03", "trade", row_count="0.9"),
        make_probe("b mfn PREF", "tariff", ok=" YES "),
        make_probe("c", "macro", row_count="nan"),
        make_probe("d", "trade"),
    ]
    assert [row[2:] for row in report("availability_matrix", probe_results=probes)] == [
        (
            "TRADE_SMOKE",
            "2020M03",
            0,
            "NO",
            "NO_DATA_BUT_API_OK",
            "TRADE_RECENT_YEAR_GAP",
        ),
        ("TARIFF_PREF", None, 1, "YES", "AVAILABLE", "TARIFF_PREF_AVAILABLE"),
        (
            "MACRO_INDICATOR",
            None,
            None,
            "UNKNOWN",
            "MISSING_OR_FAILED",
            "MACRO_CONTEXT_RISK",
        ),
    ]
    tables = {"probe_results": probes[:1], "mirror_cases": [make_case(), make_case()]}
    assert report("scope_recommendations", "breakdown = 'ACTION'", **tables) == [
        ("ACTION", "EXCLUDE_OR_RETEST", 2),
        ("ACTION", "TRADE_RECENT_YEAR_GAP", 1),
    ]
