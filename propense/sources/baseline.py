"""Write-once storage for the drift baseline: the first table saved is never replaced."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from propense.sources.documents import exists, read_document, write_document


@dataclass(frozen=True)
class BaselineStore:
    """A directory that stores at most one baseline.

    A snapshot is committed only once the manifest references it, and the manifest is written last. An interrupted
    write therefore leaves the store empty, and the next call to ``offer`` succeeds.
    """

    spark: SparkSession
    folder: str

    @property
    def _manifest(self) -> str:
        return f"{self.folder}/baseline.json"

    def exists(self) -> bool:
        return exists(self.spark, self._manifest)

    def offer(self, df: DataFrame) -> bool:
        """Save ``df`` as the baseline if none exists, and return whether this call created it."""
        if self.exists():
            return False
        snapshot_name = f"snapshot-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{snapshot_name}")
        # A concurrent writer may have committed a baseline during the write.
        if self.exists():
            return False
        write_document(self.spark, self._manifest, {"snapshot": snapshot_name})
        return True

    def read(self) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.folder}/{read_document(self.spark, self._manifest)['snapshot']}"
        )
