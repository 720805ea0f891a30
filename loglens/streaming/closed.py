"""Sliding windows of a live log, computed when they close.

A stream that keeps its windows as state holds every row in all windows it lies in, 30 of
them for a monitor. Here the only state is the parsed log itself, landed once as files for
all outputs. Whenever new rows arrive, an output computes the windows that event time has
closed since its last batch, with the plan for batches, from the landed rows that these
windows cover. A late row is in the log by then, so it counts in every window still open.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from loglens.schemas import ACCESS_SCHEMA
from loglens.sources.tables import is_directory

#: Where a message is in its topic.
PLACE = (StructField("partition", IntegerType()), StructField("offset", LongType()))
#: The landed log: parsed records by UTC day, so that a batch opens recent files only, with the time as a
#: whole number too: Spark skips parts of a Parquet file by the bounds of numbers, but not of timestamps.
LANDED_SCHEMA = StructType([*PLACE, *ACCESS_SCHEMA, StructField("second", LongType()), StructField("day", DateType())])
#: Number of the batch that holds the windows still open when a topic has ended.
END = -1


@dataclass
class ClosedWindows:
    """One output over a landed log, called by ``foreachBatch``; every window is written once.

    ``build`` makes windows of parsed records, or other rows that are settled at the time in
    their column ``time``; ``size`` seconds of the log before it, or more, must settle them.
    A window is handed to ``write`` (rows, batch number) once the largest time seen is
    ``delay`` seconds past its end. ``progress`` keeps, for each batch, the time up to which
    windows are written. A batch that is repeated after a failure has the same number and
    the same windows, so ``write`` replaces what it wrote.
    """

    spark: SparkSession
    log: str
    build: Callable[[DataFrame], DataFrame]
    write: Callable[[DataFrame, int], None]
    progress: str
    size: int = 600
    delay: int = 10
    time: str = "window_end"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.unix_seconds(F.max("ts"))).first()[0]
        after = self._written(f"{self.progress}/batch_id={batch_id - 1}")
        until = max(t for t in (after, latest and latest - self.delay, 0) if t is not None)
        self.write(self.windows(after, until), batch_id)
        self.spark.range(1).select(F.lit(until).cast("long").alias("until")).write.mode("overwrite").parquet(f"{self.progress}/batch_id={batch_id}")

    def finish(self) -> None:
        """Write the windows that a topic which has ended leaves open."""
        self.write(self.windows(self._written(self.progress), None), END)

    def windows(self, after: int | None, until: int | None) -> DataFrame:
        """The windows that end later than ``after`` and not later than ``until``; null: no bound."""
        log, end = self.spark.read.schema(LANDED_SCHEMA).parquet(self.log), F.unix_seconds(self.time)
        if after is not None:
            first = F.timestamp_seconds(F.lit(after - self.size))
            # Files that were landed before they had this column have null in it.
            recent = F.col("second").isNull() | (F.col("second") >= after - self.size)
            log = log.where((F.col("day") >= F.to_date(first)) & recent & (F.col("ts") > first))
        windows = self.build(log.drop("second", "day"))
        if after is not None:
            windows = windows.where(end > after)
        return windows if until is None else windows.where(end <= until)

    def _written(self, path: str) -> int | None:
        return self.spark.read.parquet(path).agg(F.max("until")).first()[0] if is_directory(self.spark, path) else None
