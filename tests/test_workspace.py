from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tallyport.session import get_shared_dir, run_concurrently
from tallyport.sources.workspace import Workspace
from tests.builders import make_arrow_table, make_partner, make_partners, values


@pytest.fixture
def workspace(spark, given, work):
    return Workspace(spark, given(dim_partner=make_partners(2)), work)


def test_written_table_shadows_input_without_modifying_it(workspace):
    workspace.write("dim_partner", workspace.read("dim_partner").filter("is_aggregate"))
    assert workspace.read("dim_partner").count() == 1
    assert workspace.input("dim_partner").count() == 3


def test_load_target_preserves_column_added_in_newer_files(spark, tmp_path):
    table_dir = tmp_path / "dim_partner.parquet"
    table_dir.mkdir()
    old_schema_table = make_arrow_table("dim_partner", [make_partner(2)]).drop_columns(
        "region"
    )
    pq.write_table(old_schema_table, table_dir / "0.parquet")
    pq.write_table(
        make_arrow_table("dim_partner", [make_partner(3, region="Asia")]),
        table_dir / "1.parquet",
    )
    assert values(Workspace(spark, tmp_path).load_target("dim_partner"), "region") == [
        "Asia",
        None,
    ]


def test_user_defined_version_column_is_preserved(spark, workspace):
    workspace.write("editions", spark.range(2).selectExpr("id AS version"))
    assert values(workspace.read("editions"), "version") == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, workspace):
    workspace.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        workspace.write(
            "numbers",
            spark.range(99).selectExpr("IF(id < 98, id, raise_error('stopped'))"),
        )
    assert values(workspace.read("numbers"), "id") == [0, 1, 2]


def write_parts_and_read(
    workspace: Workspace, ids: range, label: str, **write_options
) -> list:
    """Write one partition per id and return the table's rows using Spark's Parquet reader."""
    df = workspace.spark.range(ids.start, ids.stop).selectExpr(
        "id", f"'{label}' AS label"
    )
    workspace.write("parts", df, divide_by="id", **write_options)
    parquet_df = workspace.spark.read.schema(df.schema).parquet(
        workspace.location("parts")
    )
    assert values(parquet_df, "id", "label") == values(
        workspace.read("parts"), "id", "label"
    )
    return values(parquet_df, "id", "label")


def test_overwrite_drops_existing_partitions_unless_keep_other_parts_is_set(
    spark, workspace
):
    def write_in_new_run(*args, **kwargs) -> list:
        new_workspace = Workspace(spark, workspace.data_dir, workspace.folder.path)
        return write_parts_and_read(new_workspace, *args, **kwargs)

    assert write_in_new_run(range(2), "a") == [(0, "a"), (1, "a")]
    assert write_in_new_run(range(1, 3), "b", keep_other_parts=True) == [
        (0, "a"),
        (1, "b"),
        (2, "b"),
    ]
    assert values(
        spark.read.parquet(*workspace.superseded("parts")), "id", "label"
    ) == [(1, "a")]
    assert workspace.parts_written_since("parts", 1) == {"id=1", "id=2"}
    assert workspace.parts_written_since("parts", 2) == set()
    assert write_in_new_run(range(2, 3), "c") == [(2, "c")]
    assert len(workspace.superseded("parts")) == 2
    assert workspace.parts_written_since("parts", 1) is None
    assert write_in_new_run(range(0), "d") == []


def test_overwrite_deletes_superseded_files_from_same_run(workspace, work):
    for label in "abc":
        write_parts_and_read(workspace, range(1), label, keep_other_parts=True)
    assert len(list(Path(work).rglob("*.parquet"))) == 1


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_interrupted_commit_is_completed_on_next_access(spark, workspace, moves):
    write_parts_and_read(workspace, range(2), "a")
    original_move = workspace.folder.move
    remaining_moves = iter(range(moves))

    def move_or_raise(*paths: str) -> None:
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move(*paths)

    workspace.folder.move = move_or_raise
    with pytest.raises(InterruptedError):
        write_parts_and_read(workspace, range(1, 3), "b", keep_other_parts=True)
    restarted_workspace = Workspace(spark, workspace.data_dir, workspace.folder.path)
    assert values(restarted_workspace.read("parts"), "id", "label") == [
        (0, "a"),
        (1, "b"),
        (2, "b"),
    ]


def test_check_report_records_most_severe_outcome(spark, workspace):
    workspace.publish_checks(
        "sizes", spark.range(5), fail_if="id > 3", warn_if="id > 1"
    )
    report = workspace.last_report("sizes")
    assert report == {"outcome": "FAIL", "rows": 5, "failed": 1, "warned": 3}
    workspace.publish_checks("sizes", spark.range(0), fail_if="id > 3")
    assert workspace.last_report("sizes")["outcome"] == "PASS"


def test_workspace_defaults_to_shared_dir(spark, small):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Workspace(spark, small).folder.path.startswith(f"file:{shared_dir}/")


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]
