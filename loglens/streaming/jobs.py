"""Streaming jobs: the access-log archive, the monitors and the alerts.

Every query has its own checkpoint folder, so a restart on the same folder
resumes after the last committed offsets (or files) and neither loses nor
repeats output: file sinks commit each batch through their metadata log, and
ranked outputs are written per batch id with overwrite, so a retried batch
replaces its rows.

Event time is the time written in the line. A window is emitted once, when the
largest time seen passes its end by the watermark delay (10 s); rows arriving
after that are missing from that window only. Every parsed row advances event
time, including rows a monitor does not count. A silent source holds back its
last windows until later rows arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from loglens.operators import alerts as al
from loglens.operators.access import parse_access_logs
from loglens.operators.blocking import LISTED_SECONDS, blocked_requests
from loglens.operators.ranking import rank_by_hits, top_k
from loglens.plans.access import COMMON_MONITORS, monitor
from loglens.sinks.files import make_folder, read_written_csv, write_report
from loglens.schemas import ACCESS_SCHEMA, WINDOWED_SCHEMA
from loglens.session import work_path
from loglens.sources.access import message_lines, read_feed_files
from loglens.sources.filing import CSV_DIALECT
from loglens.sources.tables import ACCESS_FEED, ATTACK_FEED, is_directory, table_path
from loglens.streaming.closed import END, LANDED_SCHEMA, PLACE, ClosedWindows

#: Default lateness allowed before a window is closed.
WATERMARK_DELAY = "10 seconds"
#: Micro-batch interval of the live jobs.
TRIGGER_INTERVAL = "5 seconds"

#: Output folder of each monitor and alert under a job's output root.
OUTPUT_FOLDERS = {
    "status": "status-watcher",
    "url": "url-watcher",
    "ip": "ip-watcher",
    "not_found": "not-found",
    "dos": "dos-attack",
    "brute_force": "ip-blacklist",
}

ALL_OUTPUTS = (*COMMON_MONITORS, "dos", "brute_force")
#: Folder of the parsed log beside them, and of the log that they are computed from below the checkpoint folder.
ARCHIVE_FOLDER, LANDED_FOLDER = "access-log", "landed"
#: Columns of the alerts' files.
ALERT_COLUMNS = {
    "dos": "window_start timestamp, window_end timestamp, errors bigint, message string",
    "brute_force": "window_start timestamp, window_end timestamp, ip string, errors bigint, message string",
}


def parsed_stream(records: DataFrame, strict: bool = True, delay: str = WATERMARK_DELAY,
                  by_arrival: bool = False) -> DataFrame:
    """Typed access-log records of a stream of topic records, with a watermark on ``ts``.

    With ``by_arrival`` the records keep ``kafka_ts`` and the watermark is on
    arrival time instead, for the arrival-time monitors and alerts (pass
    ``time_col="kafka_ts"`` to them). Arrival times only grow, so nothing is late.
    """
    if by_arrival:
        lines = records.select("kafka_ts", F.col("value").cast("string").alias("value"))
        return parse_access_logs(lines, strict=strict, keep=("kafka_ts",)).withWatermark("kafka_ts", delay)
    return parse_access_logs(message_lines(records), strict=strict).withWatermark("ts", delay)


def _output(access: DataFrame, name: str) -> DataFrame:
    if name == "dos":
        return al.dos_alerts(access)
    if name == "brute_force":
        return al.brute_force_alerts(access)
    return monitor(access, name)


def _start(writer, trigger: dict) -> StreamingQuery:
    return writer.trigger(**trigger).start()


def _trigger(available_now: bool, interval: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}


def archive_access(
    access: DataFrame, path: str, checkpoint: str, available_now: bool = False, interval: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Append every parsed record to a CSV folder without header.

    Rejected lines are not archived. No watermark applies, so late lines are
    archived like any other. The file sink's metadata log makes each batch
    appear exactly once across restarts.
    """
    writer = (
        access.writeStream.format("csv")
        .options(**CSV_DIALECT)
        .option("header", "false")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", path)
    )
    return _start(writer, _trigger(available_now, interval))


def write_monitor(
    df: DataFrame, path: str, checkpoint: str, available_now: bool = False, interval: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Append each emitted window's rows to a CSV folder with a header and window bounds."""
    writer = (
        df.writeStream.format("csv")
        .options(**CSV_DIALECT)
        .option("header", "true")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", path)
    )
    return _start(writer, _trigger(available_now, interval))


def ranked_batch_writer(path: str, k: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch ranked within its windows.

    Append mode hands over all rows of a window in the batch that emits it, so
    the ranks are complete. Each batch goes to ``<path>/batch_id=<n>`` with
    overwrite, so a batch retried after a failure replaces its rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_by_hits(batch) if k is None else top_k(batch, k)
        write_report(ranked, f"{path}/batch_id={batch_id}")

    return write


def write_ranked_monitor(
    df: DataFrame, path: str, checkpoint: str, k: int | None = None, available_now: bool = False,
    interval: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Stream a monitor's emitted windows, ranked by hits (top ``k`` when given), to ``path``."""
    writer = (
        df.writeStream.foreachBatch(ranked_batch_writer(path, k))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, _trigger(available_now, interval))


def _show_batch(name: str, k: int) -> Callable[[DataFrame, int], None]:
    def show(batch: DataFrame, batch_id: int) -> None:
        if name in COMMON_MONITORS:
            batch = top_k(batch, k)
        batch = batch.orderBy(*batch.columns[:3]).persist()
        try:
            batch.show(max(1, batch.count()), truncate=False)
        finally:
            batch.unpersist()

    return show


def land_parsed(records: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Parse the topic once and append the typed records to a Parquet folder, by UTC day.

    The file sink commits each batch atomically through its metadata log, so
    streams reading ``path`` only ever see whole batches, exactly once.
    """
    writer = (
        parse_access_logs(records, keep=[f.name for f in PLACE])
        .withColumns({"second": F.unix_seconds("ts"), "day": F.to_date("ts")})
        .writeStream.format("parquet")
        .partitionBy("day")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", path)
    )
    return _start(writer, _trigger(available_now, interval))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The records landed by :func:`land_parsed`, as a stream."""
    return spark.readStream.schema(LANDED_SCHEMA).parquet(path).select(ACCESS_SCHEMA.fieldNames())


def window_outputs(spark: SparkSession, names: Sequence[str], landed: str, checkpoint: str, out: str | None = None, k: int = 15) -> dict[str, ClosedWindows]:
    """The named monitors and alerts over a landed log, written below ``out`` or shown on the console."""

    def writer(name: str) -> Callable[[DataFrame, int], None]:
        if out is None:
            return _show_batch(name, k)
        return lambda windows, batch_id: write_report(windows, f"{out}/{OUTPUT_FOLDERS[name]}/batch_id={batch_id}")

    return {name: ClosedWindows(spark, landed, partial(_output, name=name), writer(name), f"{checkpoint}/written/{OUTPUT_FOLDERS[name]}")
            for name in names}


def output_names(monitors: str) -> tuple[str, ...]:
    names = {"all": ALL_OUTPUTS, "common": COMMON_MONITORS}.get(monitors)
    if names is None:
        raise ValueError(f"unknown monitor set {monitors!r}; expected 'all' or 'common'")
    return names


def run_monitors(
    records: DataFrame,
    checkpoint: str,
    monitors: str = "all",
    out: str | None = None,
    available_now: bool = False,
    interval: str = TRIGGER_INTERVAL,
    k: int = 15,
    landed: str | None = None,
) -> list[StreamingQuery]:
    """Start one streaming query per monitor (``common``) or per monitor and alert (``all``).

    ``records`` is a stream of topic records (see :mod:`loglens.sources.access`). One more
    query parses them once into Parquet under ``landed`` (by default below
    ``checkpoint``), where all outputs read them; it comes first in the result. With
    ``out`` every output's windows are written to its own folder under ``out`` as CSV with
    a header and window bounds, one subfolder for each batch, and ``all`` also archives
    every parsed record there; without it each closed window's top ``k`` rows and every
    alert are shown on the console. ``checkpoint/<name>`` holds each query's progress.
    """
    names, spark = output_names(monitors), records.sparkSession
    landed = landed or f"{checkpoint}/{LANDED_FOLDER}"
    make_folder(spark, landed)
    queries = [land_parsed(records, landed, f"{checkpoint}/parsed", available_now, interval)]
    if available_now:
        queries[0].awaitTermination()
    if out is not None and monitors == "all":
        queries.append(archive_access(read_landed(spark, landed), f"{out}/{ARCHIVE_FOLDER}", f"{checkpoint}/{ARCHIVE_FOLDER}", available_now, interval))
    for name, write in window_outputs(spark, names, landed, checkpoint, out, k).items():
        writer = read_landed(spark, landed).select("ts").writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/{OUTPUT_FOLDERS[name]}")
        queries.append(_start(writer, _trigger(available_now, interval)))
    return queries


def finish_monitors(spark: SparkSession, checkpoint: str, monitors: str, out: str | None = None, landed: str | None = None) -> None:
    """Write the windows that are still open, once the topic has ended and :func:`run_monitors` has handled all of it."""
    outputs = window_outputs(spark, output_names(monitors), landed or f"{checkpoint}/{LANDED_FOLDER}", checkpoint, out)
    with ThreadPoolExecutor(len(outputs)) as pool:
        list(pool.map(ClosedWindows.finish, outputs.values()))


# Entry points over a data folder ------------------------------------------------


def _feed_stream(spark: SparkSession, data_dir: str, table: str = ACCESS_FEED) -> DataFrame:
    # A table written by Spark is a folder of part files; a single landed file
    # is streamed from its folder, restricted to its name.
    path = table_path(data_dir, table)
    if is_directory(spark, path):
        return read_feed_files(spark, path, stream=True)
    return read_feed_files(spark, data_dir, stream=True, glob=f"{table}.parquet")


def access_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic message's value as a line, in offset order within a partition.

    The topic is consumed as a stream from the earliest record.

    The stream's checkpoint records what was consumed; the lines land in a
    Parquet folder under the shared checkpoint folder and are returned from there.
    """
    root = work_path(spark, "feed-lines")
    records = _feed_stream(spark, data_dir)
    query = (
        records.select("partition", "offset", F.col("value").cast("string").alias("value"))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .option("path", f"{root}/lines")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Partition and offset are kept in the landed lines only to return them in topic order.
    return spark.read.parquet(f"{root}/lines").orderBy("partition", "offset").select("value")


def access_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every parsed line of the topic to CSV as a stream, and return the archive."""
    root = work_path(spark, "access-archive")
    access = parse_access_logs(message_lines(_feed_stream(spark, data_dir)))
    archive_access(access, f"{root}/archive", f"{root}/checkpoint", available_now=True).awaitTermination()
    return read_written_csv(spark, f"{root}/archive", ACCESS_SCHEMA, header=False)


def monitor_topic(spark: SparkSession, data_dir: str, monitors: str) -> str:
    """Run the monitor job over the whole topic and write its last windows; returns the output folder."""
    root = work_path(spark, f"monitors-{monitors}")
    for query in run_monitors(_feed_stream(spark, data_dir), f"{root}/checkpoint", monitors, out=f"{root}/out", available_now=True):
        query.awaitTermination()
    finish_monitors(spark, f"{root}/checkpoint", monitors, out=f"{root}/out")
    return f"{root}/out"


def written_windows(spark: SparkSession, out: str, name: str) -> DataFrame:
    """What the job has written for one output, with the number of its batch (``closed.END`` for the last windows)."""
    schema = StructType.fromDDL(ALERT_COLUMNS[name]) if name in ALERT_COLUMNS else WINDOWED_SCHEMA
    return read_written_csv(spark, f"{out}/{OUTPUT_FOLDERS[name]}", StructType([*schema, StructField("batch_id", IntegerType())]))


def monitor_job_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the streaming job with the four monitors wrote, tagged by monitor."""
    out = monitor_topic(spark, data_dir, "common")
    parts = [written_windows(spark, out, name).select(F.lit(name).alias("monitor"), *WINDOWED_SCHEMA.fieldNames())
             for name in COMMON_MONITORS]
    return reduce(DataFrame.unionByName, parts)


def monitor_job_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the streaming job with all monitors and alerts wrote, tagged by output folder; it also archives the log."""
    out = monitor_topic(spark, data_dir, "all")
    parts = []
    for name in ALL_OUTPUTS:
        rows = written_windows(spark, out, name).drop("batch_id")
        if name == "brute_force":
            rows = rows.withColumnRenamed("ip", "label")
        parts.append(rows.select(F.lit(OUTPUT_FOLDERS[name]).alias("output"), "*"))
    columns = ["output", *WINDOWED_SCHEMA.fieldNames(), "errors", "message"]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(columns)


def settled_rows(spark: SparkSession, data_dir: str, name: str, build: Callable[[DataFrame], DataFrame], **options) -> DataFrame:
    """Run one output over the second site's whole topic; what it wrote, with ``emitted``: before the topic ended.

    ``options`` are those of :class:`~loglens.streaming.closed.ClosedWindows`.
    """
    root = work_path(spark, name)
    landed, out = f"{root}/landed", f"{root}/out"
    make_folder(spark, landed)
    land_parsed(_feed_stream(spark, data_dir, ATTACK_FEED), landed, f"{root}/parsed", available_now=True).awaitTermination()
    output = ClosedWindows(spark, landed, build, lambda rows, batch_id: write_report(rows, f"{out}/batch_id={batch_id}"), f"{root}/written", **options)
    writer = read_landed(spark, landed).select("ts").writeStream.foreachBatch(output).option("checkpointLocation", f"{root}/checkpoint")
    _start(writer, _trigger(True, TRIGGER_INTERVAL)).awaitTermination()
    output.finish()
    schema = StructType([*build(spark.createDataFrame([], LANDED_SCHEMA)).schema, StructField("batch_id", IntegerType())])
    return read_written_csv(spark, out, schema).withColumn("emitted", F.col("batch_id") != END).drop("batch_id")


def alert_brute_force_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brute-force alerts sent when the second site's topic ended, and those of the windows it left open."""
    return settled_rows(spark, data_dir, "brute-force", al.brute_force_alerts)


def blacklist_block_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to the second site from addresses listed for an hour after a brute-force alert."""
    return settled_rows(spark, data_dir, "blocked", blocked_requests, size=600 + LISTED_SECONDS, time="ts").drop("emitted")
