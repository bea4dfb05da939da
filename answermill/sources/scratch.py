"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from answermill.sources.filesystem import hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Write options for rows of about 1 MB. Small row groups keep read batches small and allow a large
# file to be split across tasks.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}

_PROCESS_SCRATCH_FOLDER = f"answermill-{uuid.uuid4().hex}"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="answermill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root that is deleted on process exit."""
    folder = f"{get_scratch_root(spark)}/{_PROCESS_SCRATCH_FOLDER}"
    fs, jvm_path = hadoop_path(spark, folder)
    fs.mkdirs(jvm_path)
    fs.deleteOnExit(jvm_path)
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregates to be computed during the next action, avoiding a second scan."""
    observation = Observation()
    columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, *columns), observation


class ScratchFolder:
    """A temporary folder for one job's intermediate tables.

    It is deleted when its `with` block exits, or otherwise on process exit. Scratch folders are the
    only data this library ever deletes.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._path = new_scratch_path(spark, prefix)

    def new_path(self) -> str:
        """Return a unique path inside the folder."""
        return f"{self._path}/{uuid.uuid4().hex}"

    def store(self, df: DataFrame, *partition_by: str, **options: str) -> DataFrame:
        """Write to Parquet and read back to truncate lineage and get accurate size statistics."""
        path = self.new_path()
        df.write.options(**options).parquet(
            path, partitionBy=list(partition_by) or None
        )
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the folder. DataFrames stored in it can no longer be read."""
        fs, jvm_path = hadoop_path(self._spark, self._path)
        fs.delete(jvm_path, True)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


class IterationCheckpoint:
    """Checkpointed state of an iterative job. The lineage of `rows` is truncated at each step."""

    def __init__(self, df: DataFrame, progress: Column):
        self._progress = progress
        self._folder = None
        self.advance(df)

    def advance(self, df: DataFrame) -> None:
        """Checkpoint the next state, record its `progress` metric and delete the previous state."""
        folder = ScratchFolder(df.sparkSession, "loop")
        df, observation = observe_metrics(df, progress=self._progress)
        self.rows = folder.store(df)
        self.progress = observation.get["progress"]
        if self._folder:
            self._folder.remove()
        self._folder = folder
