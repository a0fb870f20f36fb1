"""Tables that a stream updates batch by batch, for months on end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from litigia.sources.layers import SharedFiles

#: So many folders of like size are merged into one.
MERGED = 16


def span(batch_id: int) -> int:
    """How many batches the folder of one stands for, itself and those before it: 1, or a power of MERGED."""
    batches = 1
    while (batch_id + 1) % (batches * MERGED) == 0:
        batches *= MERGED
    return batches


def covering(last: int) -> list[int]:
    """The batches whose folders together hold everything up to batch `last`, oldest first."""
    found = []
    while last >= 0:
        found.append(last)
        last -= span(last)
    return found[::-1]


class KeyedTable:
    """The changed rows of every micro-batch in a folder of its own; folders of like size are merged.

    `merge` turns any union of old and changed rows into the rows that
    count, one per key for example; it must not depend on their order. Every
    sixteenth batch writes its rows merged with the fifteen before it, every
    256th with all since the last such one, and so on: a row is rewritten
    once per power, and a read opens at most fifteen folders of each size.
    A replayed batch overwrites its own folder with the same rows. Folders
    that a merged one has made needless are deleted by the run that wrote
    them, some batches later; those of earlier runs stay.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], partition_by: tuple[str, ...] = ()
    ):
        self.spark, self.path, self.schema, self.merge, self.partition_by = spark, path, schema, merge, partition_by
        self._files = SharedFiles(spark, path)
        self._made: list[int] = []

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _rows(self, spark: SparkSession, batches: list[int]) -> DataFrame:
        if not batches:
            return spark.createDataFrame([], self.schema)
        stored = spark.read.schema(self.schema).option("basePath", self.path).parquet(*map(self._folder, batches))
        return stored.select(StructType.fromDDL(self.schema).names)

    def newest(self) -> int:
        """The last batch that was stored whole; -1 if none was."""
        ids = sorted((int(n.removeprefix("batch=")) for n in self._files.names(self.path) if n.startswith("batch=")), reverse=True)
        return next((i for i in ids if "_SUCCESS" in self._files.names(self._folder(i))), -1)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Stores one micro-batch; made for `foreachBatch`."""
        needed = covering(batch_id - 1)
        for old in [i for i in self._made if i < batch_id - MERGED and i not in needed]:
            self._files.delete_folder(self._folder(old))
            self._made.remove(old)
        merged = [i for i in needed if i > batch_id - span(batch_id)]
        if merged:
            batch = self.merge(self._rows(batch.sparkSession, merged).unionByName(batch))
        batch.write.mode("overwrite").partitionBy(*self.partition_by).parquet(self._folder(batch_id))
        if batch_id not in self._made:
            self._made.append(batch_id)

    def up_to(self, batch_id: int, spark: SparkSession | None = None) -> DataFrame:
        """All stored rows up to a batch, not yet merged."""
        return self._rows(spark or self.spark, covering(batch_id))

    def read(self) -> DataFrame:
        """The table as it stands."""
        return self.merge(self.up_to(self.newest()))
