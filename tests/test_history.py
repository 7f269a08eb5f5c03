import pyarrow.parquet as pq

from tallyport.operators.intervals import find_interval_violations
from tallyport.plans.history import HISTORY, NAMES, facts_as_of, partner_history
from tallyport.sources.workspace import Workspace
from tests.builders import (
    make_arrow_table,
    make_landing_line,
    mirrored,
    official,
    list_data_files,
    make_partners,
    rate,
    values,
)

VERSION_COLUMNS = ("version", "partner_name", "preferential", "valid_from", "valid_to")


def make_named_partner_line(name: str | None, period: int | str, **fields) -> dict:
    return make_landing_line(partner_name=name, period=str(period), **fields)


def test_late_deliveries_split_and_merge_versions_and_replays_are_idempotent(
    spark, given, work, tmp_path
):
    data = given(
        dim_partner=make_partners(1),
        trade_landing=[
            make_named_partner_line("Old", 201603),
            make_named_partner_line("Old", 201901),
            make_named_partner_line("New", 202101),
        ],
        fact_trade=[
            official(1, 201712),
            official(2, 201801),
            official(4, 201812),
            mirrored(8),
        ],
    )
    workspace = Workspace(spark, data, work)

    def apply_delivery(name: str, *lines: dict) -> list:
        if lines:
            pq.write_table(
                make_arrow_table("trade_landing", list(lines)), tmp_path / name
            )
        versions_df = partner_history(spark, data, work, delivery=str(tmp_path / name))
        assert workspace.last_report("partner_history")["outcome"] == "PASS"
        partner_df = versions_df.filter("partner_key = 2")
        return values(
            partner_df, "valid_from", "valid_to", "partner_name", "total_value_usd"
        )

    assert apply_delivery("split", make_named_partner_line("Brief", 201801)) == [
        (201501, 201712, "Old", 1),
        (201801, 201812, "Brief", 6),
        (201901, 202012, "Old", 0),
        (202101, 202412, "New", 0),
    ]
    merged = [(201501, 202012, "Old", 7), (202101, 202412, "New", 0)]
    assert apply_delivery("merge", make_named_partner_line("Old", 201801)) == merged
    files_before_replay = [
        list_data_files(workspace, name) for name in (HISTORY, NAMES)
    ]
    assert (
        apply_delivery("split")
        == apply_delivery("copy", make_named_partner_line("Old", 201801))
        == merged
    )
    assert [
        list_data_files(workspace, name) for name in (HISTORY, NAMES)
    ] == files_before_replay
    assert not workspace.is_written("dim_partner")


def test_facts_join_to_partner_version_valid_in_their_month(spark, given, work):
    data = given(
        dim_partner=make_partners(2),
        trade_landing=[
            make_named_partner_line("Before", 201406),
            make_named_partner_line("Overruled", 201607),
            make_named_partner_line(" before ", 201607),
            make_named_partner_line("Afterwards", 202501),
            *[
                make_named_partner_line("Ignored", period)
                for period in (201613, "2016", "")
            ],
            make_named_partner_line("Ignored", 201801, staging_file="bridge"),
            make_named_partner_line("Ignored", 201801, partner_code="999"),
            make_named_partner_line(" ", 201901),
        ],
        fact_tariff=[
            rate(None, year=2020, partner=2, combo="VN_IMPORT_PREF"),
            rate(1, year=2016, partner=2, combo="MKT_EXPORT_MFN"),
            rate(1, year=2010, partner=3, combo="VN_IMPORT_PREF"),
        ],
        fact_trade=[official(1, date) for date in (201412, 201606, 201607, 202412)]
        + [official(1, partner=9)],
    )
    assert values(facts_as_of(spark, data, work), "trade_key", *VERSION_COLUMNS) == [
        (1, *[None] * 5),
        (2, 1, "Before", False, 201501, 201606),
        (3, 2, "before", False, 201607, 201912),
        (4, 3, "before", True, 202001, 202412),
        (5, *[None] * 5),
    ]
    assert values(
        facts_as_of(spark, data, work, fact="fact_tariff"), "date_key", "version"
    ) == [
        (201000, None),
        (201600, 1),
        (202000, 3),
    ]
    other_partners_df = (
        Workspace(spark, data, work).read(HISTORY).filter("partner_key <> 2")
    )
    assert values(other_partners_df, *VERSION_COLUMNS) == [
        (1, "Land 1", False, 201501, 202412),
        (1, "Land 3", True, 201501, 202412),
    ]


def test_detects_interval_overlaps_gaps_and_invalid_bounds(spark):
    intervals_by_key = {
        "sound": [(202001, 202012), (202101, 202112)],
        "OVERLAP": [(202001, 202101), (202101, 202112)],
        "HOLE_BEFORE": [(202001, 202011), (202101, 202112)],
        "HOLE_AFTER": [(202001, 202111)],
        "OUT_OF_RANGE": [(201912, 202112)],
        "BACKWARDS": [(202112, 202001)],
    }
    rows = [
        (key, *interval)
        for key, intervals in intervals_by_key.items()
        for interval in intervals
    ]
    versions_df = spark.createDataFrame(
        rows, "key string, valid_from int, valid_to int"
    )
    violations = values(
        find_interval_violations(versions_df, "key", 202001, 202112), "key", "fault"
    )
    assert violations == sorted(
        (key, key) for key in intervals_by_key if key != "sound"
    )
