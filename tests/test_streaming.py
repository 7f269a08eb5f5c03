import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallyport.sources.workspace import Workspace
from tallyport.streaming import reconciliation, trade_batches
from tests.builders import (
    make_arrow_table,
    make_trade_batch,
    make_landing_line,
    list_data_files,
    make_trade_record,
    make_saved_file,
    values,
)


def append_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Write ``rows`` to a new Parquet file in the table's directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def test_discrepancy_level_is_recomputed_on_home_and_mirror_updates(
    spark, tmp_path, work
):
    def append_and_reconcile(*lines: dict) -> list:
        append_file(tmp_path, "trade_landing", list(lines))
        reconciled_df = reconciliation.stream_reconciliation(spark, tmp_path, work)
        return values(reconciled_df, "vn_value", "mirror_value", "discrepancy_level")

    assert append_and_reconcile(make_landing_line("150", "mirror", line_id=1)) == [
        (None, 150, "MISSING_VN_REPORTED")
    ]
    assert append_and_reconcile(make_landing_line("100", line_id=2)) == [
        (100, 150, "HIGH")
    ]
    stale_line = make_landing_line(
        "1", "mirror", line_id=4, extracted_at="2020-01-01T00:00:00"
    )
    assert append_and_reconcile(
        make_landing_line("105", "mirror", line_id=3), stale_line
    ) == [(100, 105, "LOW")]
    assert append_and_reconcile(make_landing_line("n/a", line_id=5)) == [
        (100, 105, "LOW")
    ]


def test_micro_batch_replay_and_forced_rerun_are_idempotent(
    spark, tmp_path, work, monkeypatch
):
    batch_ids = []
    original_apply_arrival = trade_batches.apply_arrival

    def fail_after_second_batch(workspace, batch_df, batch_id):
        original_apply_arrival(workspace, batch_df, batch_id)
        batch_ids.append(batch_id)
        if len(batch_ids) == 2:
            raise InterruptedError

    monkeypatch.setattr(trade_batches, "apply_arrival", fail_after_second_batch)
    append_file(tmp_path, "dim_commodity", [])
    append_file(
        tmp_path,
        "trade_batches",
        [
            make_trade_batch(
                "vn_X_2023_L1",
                make_trade_record(1),
                make_trade_record("n/a"),
                file_id=1,
            )
        ],
    )
    append_file(
        tmp_path, "trade_batches", [make_saved_file("vn_X_2023_L1", "{", file_id=2)]
    )
    with pytest.raises(StreamingQueryException):
        trade_batches.stream_trade_batches(spark, tmp_path, work, files_per_arrival=1)
    for force in (False, False, True):
        result_df = trade_batches.stream_trade_batches(
            spark, tmp_path, work, force=force
        )
        assert values(result_df, "primary_value_usd", "file_id") == [(1, 1)]
        quarantine_df = Workspace(spark, tmp_path, work).read(
            trade_batches.QUARANTINE_TABLE
        )
        assert values(quarantine_df, "reason") == ["BAD_VALUE", "UNREADABLE"]
    assert batch_ids == [0, 1, 1, 0]


def test_stream_processes_file_with_old_modification_time(spark, tmp_path, work):
    append_file(tmp_path, "trade_landing", [make_landing_line(line_id=1)])
    reconciliation.stream_reconciliation(spark, tmp_path, work)
    append_file(
        tmp_path, "trade_landing", [make_landing_line(staging_file="mirror", line_id=2)]
    )
    os.utime(tmp_path / "trade_landing.parquet" / "1.parquet", (10**9, 10**9))
    reconciled_df = reconciliation.stream_reconciliation(spark, tmp_path, work)
    assert values(reconciled_df, "discrepancy_level") == ["LOW"]


def test_single_product_update_rewrites_only_its_bucket(spark, tmp_path, work):
    def ingest_and_list_files(hs6_codes: list[str], file_id: int) -> list[set]:
        keys = [(f"{year}01", code) for year in range(2015, 2025) for code in hs6_codes]
        records = [
            make_trade_record(file_id, period=period, cmdCode=code)
            for period, code in keys
        ]
        append_file(
            tmp_path,
            "trade_batches",
            [make_trade_batch("vn_X_2023_L1", *records, file_id=file_id)],
        )
        append_file(
            tmp_path,
            "trade_landing",
            [make_landing_line(period=period, hs6=code) for period, code in keys],
        )
        trade_batches.stream_trade_batches(spark, tmp_path, work)
        reconciliation.stream_reconciliation(spark, tmp_path, work)
        workspace = Workspace(spark, tmp_path, work)
        return [
            list_data_files(workspace, stream.TABLE)
            for stream in (trade_batches, reconciliation)
        ]

    append_file(tmp_path, "dim_commodity", [])
    hs6_codes = [f"00000{n}" for n in range(1, 5)]
    for files_before, files_after in zip(
        ingest_and_list_files(hs6_codes, 1), ingest_and_list_files(hs6_codes[:1], 2)
    ):
        assert len({file.parts[1] for file in files_before - files_after}) == 1
        assert len(files_before - files_after) == 10 < len(files_before)


def test_stream_picks_up_writes_to_workspace_table(spark, given, work):
    workspace = Workspace(spark, given(), work)
    assert reconciliation.stream_reconciliation(
        spark, workspace.data_dir, work
    ).isEmpty()
    for line, expected_level in (
        (make_landing_line(), "MISSING_MIRROR"),
        (make_landing_line(staging_file="mirror"), "LOW"),
    ):
        landing_df = spark.createDataFrame(make_arrow_table("trade_landing", [line]))
        workspace.write("trade_landing", landing_df)
        reconciled_df = reconciliation.stream_reconciliation(
            spark, workspace.data_dir, work
        )
        assert values(reconciled_df, "discrepancy_level") == [expected_level]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "trade_landing.parquet").mkdir()
    assert reconciliation.stream_reconciliation(spark, tmp_path).count() == 0
