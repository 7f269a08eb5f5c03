from pathlib import Path

from tallyport.quality import queries
from tallyport.sources.workspace import Workspace
from tests.builders import (
    WORLD_KEY,
    make_annual_total,
    make_case,
    make_landing_line,
    mirrored,
    official,
    make_partner,
    make_partners,
    make_probe,
    make_product,
    rate,
    make_trade_record,
    make_saved_file,
    values,
)

VALID_TABLES = {
    "dim_partner": make_partners(1),
    "dim_commodity": [make_product(1)],
    "fact_tariff": [rate(5)],
    "fact_trade": [
        *[official(100, date) for date in (202301, 202302, 202303, 202304)],
        mirrored(100, 202301),
        mirrored(120, 202302),
        mirrored(200, 202303),
        mirrored(1, 202401, is_reported=False),
    ],
}

# Deliberately invalid data covering every violation the checks detect.
INVALID_TABLES = {
    "dim_partner": [make_partner(5), make_partner(5, partner_name=None)],
    "fact_tariff": [rate(5) | {"date_key": 202001, "tariff_type_key": 3}],
    "fact_macro": [{"date_key": 202000, "partner_key": 2, "indicator_key": 9}],
    "fact_trade": [
        official(1, trade_key=1),
        official(2, trade_key=1, month=7),
        mirrored(1, 202300, mirror_role=None, partner_code_src="1"),
    ],
}


def failed(checks_df) -> list[str]:
    return values(checks_df.filter("result = 'FAIL'"), "check_name")


def test_coverage_audit_grades_each_year_and_reports_failure(spark, given, work):
    def make_monthly_lines(year: int, count: int, **fields) -> list[dict]:
        return [
            make_landing_line(period=f"{year}{n + 1:02d}", partner_code="0", **fields)
            for n in range(count)
        ]

    bridge_fields = {"staging_file": "bridge", "hs6": "900001", "maps_to_hs6": "000001"}
    lines = (
        make_monthly_lines(2015, 12, **bridge_fields)
        + make_monthly_lines(2016, 9) * 2
        + make_monthly_lines(2017, 3, **bridge_fields)
    )
    data_dir = given(
        trade_landing=lines + make_monthly_lines(2024, 1),
        dim_commodity=[make_product(1, old_hs6="900001")],
    )
    assert queries.coverage_audit(spark, data_dir, work).count() == 20
    workspace = Workspace(spark, data_dir, work)
    grid_df = workspace.read("evidence/coverage_grid").filter("flow_code = 'X'")
    assert values(grid_df, "2015", "2016", "2017", "2022", "2024") == [
        ("OK", "PARTIAL_9", "BRIDGE_MISSING", "FAIL_EMPTY", "HAS_1")
    ]
    assert workspace.last_report("coverage_audit")["outcome"] == "FAIL"


def test_world_containment_returns_all_violations_and_reports_top_ten(
    spark, given, work
):
    partner_totals = ["102", "102.001", *map(str, range(110, 121))]
    lines = [
        make_landing_line(value, hs6=f"{n:06d}", partner_code=code)
        for n, total in enumerate(partner_totals)
        for value, code in (("100", "0"), (total, None))
    ]
    data_dir = given(trade_landing=lines)
    assert (
        queries.world_containment(spark, data_dir, work).count()
        == len(partner_totals) - 1
    )
    top_violations = Workspace(spark, data_dir, work).last_report("world_containment")[
        "worst"
    ]
    assert [round(100 * row["ratio"]) for row in top_violations] == list(
        range(120, 110, -1)
    )


def test_grain_check_fails_only_on_core_bridge_overlap(spark, given, work):
    for staging_file, expected_outcome in (("core", "PASS"), ("bridge", "FAIL")):
        data_dir = given(
            trade_landing=[
                make_landing_line(),
                make_landing_line("100.0", staging_file),
            ]
        )
        conflicts_df = queries.landing_grain_conflicts(spark, data_dir, work)
        assert values(conflicts_df, "line_count", "value_count") == [(2, 1)]
        report = Workspace(spark, data_dir, work).last_report("landing_grain_conflicts")
        assert report["outcome"] == expected_outcome


def test_annual_vs_monthly_distinguishes_source_differences_from_rounding(spark, given):
    totals_by_year = {2019: "1000.01", 2020: "1000.138", 2021: "1005", 2022: "2000"}
    data_dir = given(
        annual_totals=[
            make_annual_total(value, year) for year, value in totals_by_year.items()
        ],
        fact_trade=[
            official(1000, year * 100 + 1, WORLD_KEY) for year in range(2019, 2024)
        ],
    )
    assert values(
        queries.annual_vs_monthly(spark, data_dir), "year", "status", "tier", "flagged"
    ) == [
        (2019, "MATCH", "MATCH", False),
        (2020, "WARN_MISMATCH", "ROUNDING", False),
        (2021, "WARN_MISMATCH", "SOURCE_LEVEL_DIFF", False),
        (2022, "WARN_MISMATCH", "SOURCE_LEVEL_DIFF", True),
        (2023, "WARN_PARTIAL", None, False),
    ]


def test_estimated_share_raw_reports_file_counts_and_advice(spark, given, work):
    files = [
        make_saved_file("manifest_L1", {"rows": [make_trade_record()]}),
        make_saved_file(
            "a",
            {
                "rows_raw": [
                    make_trade_record(partnerCode=0),
                    make_trade_record(isReported=False),
                ]
            },
        ),
        make_saved_file(
            "b", [make_trade_record(isReported=None), make_trade_record(), "stray"]
        ),
        make_saved_file("c", {"count": 0}),
        make_saved_file("d", "[{"),
    ]
    data_dir = given(trade_batches=files)
    shares_df = queries.estimated_share_raw(spark, data_dir, work).filter(
        "reporter_code IS NULL"
    )
    counts = values(shares_df, "partner_kind", "record_count", "estimated_count")
    assert counts == [("BILATERAL", 3, 2), ("WORLD", 1, 0)]
    assert Workspace(spark, data_dir, work).last_report("estimated_share_raw") == {
        "outcome": "WARN",
        "read_files": 3,
        "unreadable_files": 1,
        "advice": "FLAG_ESTIMATES",
    }


def test_api_key_is_redacted_from_output_files(spark, given, work):
    # Dummy API key, not a real credential.
    url = "https://feed.example/get?subscription-key=madeupkey&cmdCode=1"
    data_dir = given(
        probe_results=[
            make_probe(f"call {url}", "trade", url=url, note=f"timed out: {url}")
        ]
    )
    evidence_df = queries.publish_probe_evidence(spark, data_dir, work)
    assert values(evidence_df, "url") == [
        "https://feed.example/get?subscription-key=***&cmdCode=1"
    ]
    output_files = [path for path in Path(work).rglob("*") if path.is_file()]
    assert {".csv", ".json"} <= {path.suffix for path in output_files}
    assert not any(b"madeupkey" in path.read_bytes() for path in output_files)


def test_scope_profile_reports_whether_gap_year_has_annual_totals(spark, given, work):
    data_dir = given(
        dim_commodity=[make_product(1, side="BOTH", expect_kw="green tea")],
        annual_totals=[
            make_annual_total(5, 2022, cmd_desc="Tea, GREEN"),
            make_annual_total(5, 2024),
        ],
    )
    profile_df = queries.scope_profile(spark, data_dir, work)
    assert values(profile_df, "flow_code", "name_match", "decision") == [
        ("M", "NO_DESCRIPTION", "REPLACE_OR_DROP"),
        ("X", "MATCH", "KEEP_FLAG_RECENT_GAP"),
    ]
    assert Workspace(spark, data_dir, work).last_report("scope_profile")[
        "has_annual_figures"
    ]


def test_coverage_matrix_unions_mirror_cases_and_probes(spark, given):
    data_dir = given(
        mirror_cases=[make_case()],
        fact_trade=[mirrored(5)],
        probe_results=[
            make_probe("Annual 2024", "trade", row_count="0"),
            make_probe("Other", None),
        ],
    )
    matrix_df = queries.coverage_matrix(spark, data_dir)
    assert values(
        matrix_df, "year_or_month", "mirror_available", "scope_recommendation"
    ) == [
        ("202301", "YES", "MIRROR_FALLBACK_DEMO"),
        ("2024", None, "TRADE_RECENT_YEAR_GAP"),
    ]


def test_coverage_matrix_joins_dimension_names_and_formats_pct_diff(spark, given):
    data_dir = given(
        mirror_cases=[make_case(hs6="900001"), make_case(partner_code="9", hs6=None)],
        fact_trade=[
            official(8, hs6_reported="900001"),
            mirrored(9, hs6_reported="900001"),
        ],
        dim_partner=make_partners(1),
        dim_commodity=[make_product(1, old_hs6="900001")],
    )
    matrix_df = queries.coverage_matrix(spark, data_dir)
    actual = values(matrix_df, "partner_name", "commodity_name", "pct_diff_text")
    assert actual == [("Land 2", "Good 1", "12.50%"), (None, None, "")]


def test_qa_rollup_fails_on_missing_evidence_and_uses_worst_verdict(spark, given, work):
    cases = [make_case(vn_anchor_usd=100, mirror_anchor_usd=1)]
    data_dir = given(
        mirror_cases=cases,
        trade_landing=[make_landing_line()],
        annual_totals=[make_annual_total(5)],
    )
    assert dict(
        values(queries.qa_rollup(spark, data_dir, work), "task", "verdict")
    ) == {
        "home_extract": "PASS",
        "mirror_extract": "WARN",
        "tariff_extract": "FAIL",
        "macro_extract": "FAIL",
        "annual_check": "PASS",
        "coverage": "FAIL",
        "overall": "FAIL",
    }
    evidence_df = Workspace(spark, data_dir, work).read("evidence/qa_rollup")
    assert evidence_df.filter("task = 'coverage'").first().status_counts == {
        "FAIL": 18,
        "PASS": 2,
    }
