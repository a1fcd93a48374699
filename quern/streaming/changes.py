"""Tables that a streaming job keeps as a log of changes.

Every micro-batch saves its changes under its own number, so a replayed batch
replaces what it wrote before. After every ``WHOLE_EVERY`` batches the merged
table is saved as well. A reader starts from the latest whole table and thus
reads at most ``WHOLE_EVERY`` batches however long the stream has run. Older
folders are left in place; those before the latest whole table can be removed
when no reader is at work on them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quern.workspace import list_folders, path_exists

WHOLE_EVERY = 20


@dataclass(frozen=True)
class ChangeLog:
    """A table in ``folder``; ``merge`` brings several rows of a key down to one and may be applied to its own results."""

    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    whole_every: int = WHOLE_EVERY

    def _folders(self, spark: SparkSession, before: int | None) -> list[str]:
        """The latest whole table, if any, and the changes after it."""
        saved = [(int(number), kind) for kind, _, number in (name.partition("=") for name in list_folders(spark, self.folder)) if number]
        earlier = sorted((x for x in saved if before is None or x[0] < before), reverse=True)
        names, start = [], -1
        for number, kind in earlier:
            path = f"{self.folder}/{kind}={number:012d}"
            if number < start:
                break
            if kind == "whole" and start < 0 and path_exists(spark, f"{path}/_SUCCESS"):
                names, start = [*names, path], number
            elif kind == "batch" and number > start and path_exists(spark, f"{path}/_SUCCESS"):
                names.append(path)
        return names

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def save(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Save the changes of a micro-batch and return them as saved."""
        spark, path = changes.sparkSession, f"{self.folder}/batch={batch_id:012d}"
        changes.write.mode("overwrite").parquet(path)
        earlier = self._folders(spark, batch_id)
        if sum("/batch=" in x for x in earlier) + 1 >= self.whole_every:
            self.merge(self._read(spark, [*earlier, path])).write.mode("overwrite").parquet(f"{self.folder}/whole={batch_id:012d}")
        return self._read(spark, [path])

    def table(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table as it is now, or as it was before a micro-batch."""
        return self.merge(self._read(spark, self._folders(spark, before)))
