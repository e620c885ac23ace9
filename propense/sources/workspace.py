"""Shared storage for checkpoints and intermediate tables, so that they survive executor loss."""

import tempfile
import uuid

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset: there all tasks share one disk, and a temporary folder stands in.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="propense-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as Parquet, which adds compression and column pruning."""
    path = new_work_folder(df.sparkSession, prefix)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RollingCheckpoint:
    """Checkpoints successive states of an iterative algorithm and deletes its superseded checkpoints."""

    def __init__(self, spark: SparkSession):
        get_shared_folder(spark)
        self._spark, self._states = spark, []

    def move_to(self, state: RDD) -> None:
        """Mark ``state`` to be checkpointed by its first action, retaining the previous checkpoint it depends on."""
        if state.isCheckpointed():
            raise ValueError("The state has a checkpoint already")
        while len(self._states) > 1 and self._states[-1].isCheckpointed():
            self._remove_oldest()
        state.checkpoint()
        self._states.append(state)

    def close(self) -> None:
        """Delete the remaining checkpoints. Their RDDs cannot be read afterwards."""
        while self._states:
            self._remove_oldest()

    def _remove_oldest(self) -> None:
        if checkpoint_path := self._states.pop(0).getCheckpointFile():
            hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(checkpoint_path)
            hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
