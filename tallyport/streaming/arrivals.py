"""Read a table as a file stream and merge its micro-batches into a target table."""

from collections.abc import Callable
from copy import copy
from uuid import uuid4

from pyspark.sql import DataFrame

from tallyport.operators.frames import empty_table
from tallyport.plans.parts import PartitionedTable
from tallyport.schemas import INPUT_SCHEMAS
from tallyport.session import checkpointed
from tallyport.sources.workspace import Workspace


def consume_new_files(
    workspace: Workspace,
    target_table: str,
    source_table: str,
    process_batch: Callable[[Workspace, DataFrame, int], None],
    force: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Pass new files of ``source_table`` to ``process_batch``, which updates ``target_table``.

    As elsewhere, a table in the work directory shadows the input table. Spark checkpoints after
    each micro-batch and replays an interrupted one. If ``force`` is set or the source path changes
    (e.g. the input becomes shadowed), progress is reset by starting a new checkpoint.
    """
    journal_path = f"checkpoints/{target_table}/_current"
    source_path = workspace.location(source_table)
    checkpoint_info = None if force else workspace.folder.last_note(journal_path)
    if checkpoint_info is None or checkpoint_info["source"] != source_path:
        checkpoint_info = {"checkpoint": uuid4().hex, "source": source_path}
        workspace.folder.add_note(journal_path, checkpoint_info)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_workspace = copy(workspace)
        batch_workspace.spark = batch_df.sparkSession
        process_batch(batch_workspace, batch_df, batch_id)

    # Use a glob so that the source can be either a single file or a directory.
    parent, _, name = source_path.rpartition("/")
    source_glob = f"{parent}/{{{name}}}"
    # By default, Spark skips files more than a week older than the newest one it has seen.
    options = {"maxFileAge": "36500d"}
    if max_files_per_trigger is not None:
        options["maxFilesPerTrigger"] = max_files_per_trigger
    checkpoint_dir = f"{workspace.folder.path}/checkpoints/{target_table}/{checkpoint_info['checkpoint']}"
    (
        workspace.spark.readStream.load(
            source_glob, "parquet", INPUT_SCHEMAS[source_table], **options
        )
        .writeStream.foreachBatch(handle_batch)
        .trigger(availableNow=True)
        .start(checkpointLocation=checkpoint_dir)
        .awaitTermination()
    )
    if not workspace.is_written(target_table):
        process_batch(
            workspace, empty_table(workspace.spark, INPUT_SCHEMAS[source_table]), 0
        )


def merge_arrival(
    workspace: Workspace,
    name: str,
    incoming: DataFrame,
    settle: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``incoming`` into table ``name``, deduplicating to one row per key with ``settle``."""
    target_df = (
        workspace.read(name)
        if workspace.is_written(name)
        else settle(incoming).limit(0)
    )

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return settle(
            existing_df.selectExpr(*updates_df.columns).unionByName(updates_df)
        )

    PartitionedTable(workspace, name, target_df, subject="hs6").merge(
        checkpointed(incoming), merge
    )
