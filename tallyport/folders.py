"""JSON journals and temporary tables on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from itertools import accumulate
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyport.session import get_shared_dir

_ROWS_PER_FILE = 40_000


class JournalFolder:
    """A directory of journals, each an append-only sequence of numbered JSON entries."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self._files = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(root_path).toString()
        self._made: set[str] = set()

    def fresh(self, prefix: str) -> str:
        """Generate a unique name for the caller to write to, and track it as owned."""
        name = f"{prefix}{uuid4().hex}"
        self._made.add(name)
        return name

    def retire(self, name: str) -> None:
        """Delete ``name`` if this instance owns it (see ``fresh``); otherwise do nothing."""
        if self._is_own(name):
            self._made.discard(name)
            self._files.delete(self._locate(name), True)

    def move(self, name: str, new_name: str) -> None:
        """Rename ``name`` to ``new_name``, which must not already exist."""
        target_path = self._locate(new_name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._locate(name), target_path
        ):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")
        if self._is_own(name):
            self._made.discard(name)
            self._made.add(new_name)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted names in subdirectory ``name``; empty if it does not exist."""
        dir_path = self._locate(name)
        if not self._files.exists(dir_path):
            return []
        statuses = self._files.listStatus(dir_path)
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def last_note(self, journal: str) -> dict[str, Any] | None:
        """Return the latest entry in ``journal``, or ``None`` if it is empty."""
        return next(self.notes(journal, -1), None)

    def notes(self, journal: str, start: int = 0) -> Iterator[dict[str, Any]]:
        """Yield the entries in ``journal`` from index ``start``, oldest first."""
        for name in self._notes(journal)[start:]:
            stream = self._files.open(self._locate(f"{journal}/{name}"))
            try:
                payload = bytes(stream.readAllBytes())
            finally:
                stream.close()
            yield json.loads(payload)

    def add_note(self, journal: str, entry: dict[str, Any]) -> None:
        """Append ``entry`` by renaming a temporary file, so readers never see a partial write."""
        temp_path = self._locate(f"{journal}/draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(entry, indent=1, default=str).encode()))
        finally:
            stream.close()
        entry_files = self._notes(journal)
        sequence_number = (
            int(entry_files[-1].removesuffix(".json")) + 1 if entry_files else 1
        )
        if not self._files.rename(
            temp_path, self._locate(f"{journal}/{sequence_number:09d}.json")
        ):
            raise OSError(
                f"Could not append to {self.path}/{journal}; is another job writing?"
            )

    def _is_own(self, name: str) -> bool:
        return any(
            prefix in self._made
            for prefix in accumulate(name.split("/"), "{}/{}".format)
        )

    def _notes(self, journal: str) -> list[str]:
        return [name for name in self.children(journal) if name.endswith(".json")]

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class Scratch(JournalFolder):
    """Temporary Parquet tables in the shared directory, deleted when the ``with`` block exits.

    Unlike checkpoints, they are compressed, support column pruning and have accurate size
    statistics, so the optimizer's estimation errors do not compound across loop iterations.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_shared_dir(spark))
        self._files_per_table: int | None = None
        self._names: dict[DataFrame, str] = {}
        self._spark, self._catalogued = spark, []

    def size_for(self, row_count: int) -> None:
        """Cap the tasks and files per table in later ``keep`` calls, based on ``row_count``.

        The session's partition count is tuned for its largest shuffle and is far too high for
        narrow tables.
        """
        self._files_per_table = 1 + row_count // _ROWS_PER_FILE

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and return a DataFrame that reads it back."""
        if self._files_per_table:
            df = df.coalesce(self._files_per_table)
        name = self.fresh("scratch-")
        df.write.parquet(f"{self.path}/{name}")
        materialized_df = df.sparkSession.read.schema(df.schema).parquet(
            f"{self.path}/{name}"
        )
        self._names[materialized_df] = name
        return materialized_df

    def keep_bucketed(self, df: DataFrame, num_buckets: int, key: str) -> DataFrame:
        """Materialize ``df`` as a bucketed table so that joins can reuse its partitioning.

        ``df`` should already be hash-partitioned by ``key`` into ``num_buckets`` partitions.
        """
        name = self.fresh("scratch_")
        self._catalogued.append(name)
        df.write.bucketBy(num_buckets, key).saveAsTable(
            name, "parquet", path=f"{self.path}/{name}"
        )
        return df.sparkSession.table(name)

    def replace(self, previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
        """Materialize the next iteration's state and delete the previous iteration's files."""
        materialized_df = self.keep(next_df)
        self.retire(self._names.pop(previous_df))
        return materialized_df

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        for name in self._catalogued:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
        for name in list(self._made):
            self.retire(name)
