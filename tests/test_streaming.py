"""Streaming jobs over topic records landed as Parquet files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loglens.operators import alerts as al
from loglens.operators.access import parse_access_logs, with_request_url
from loglens.operators.windows import sliding_traffic_approx
from loglens.plans import access
from loglens.schemas import ACCESS_SCHEMA, WINDOWED_SCHEMA
from loglens.sinks.files import read_written_csv
from loglens.sources.access import message_lines, read_feed_files
from loglens.sources.tables import read_table
from loglens.streaming import jobs as sj
from loglens.streaming.closed import ClosedWindows
from tests.rows import T0, access_line, feed_rows


def _land(spark, folder, name, lines, start_offset=0):
    feed_rows(spark, lines, start_offset).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _traffic(n=400, every=3):
    """Healthy traffic with a burst of 60 errors from one address at the start."""
    lines = [access_line(ip="203.0.113.9", status=403, request="POST /login HTTP/1.1") for _ in range(60)]
    lines += [access_line(ip=f"10.0.0.{i % 7}", when=T0 + dt.timedelta(seconds=every * i),
                          request=f"GET /p/{i % 5} HTTP/1.1", status=(404 if i % 11 == 0 else 200),
                          agent=f"agent/{i % 3}") for i in range(n)]
    return lines


def _sentinel():
    return access_line(when=T0 + dt.timedelta(days=1), status=200)


def _run_to_end(df, checkpoint, table):
    q = (df.writeStream.format("memory").queryName(table).outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return df.sparkSession.table(table)


def test_stream_equals_batch_once_closed(spark, tmp_dir):
    lines = _traffic()
    _land(spark, f"{tmp_dir}/in", "part1", lines)
    _land(spark, f"{tmp_dir}/in", "part2", [_sentinel()], start_offset=len(lines))
    stream = sj.parsed_stream(read_feed_files(spark, f"{tmp_dir}/in", stream=True))
    batch = parse_access_logs(message_lines(feed_rows(spark, lines)))
    for name in ("status", "url", "ip", "not_found"):
        got = _run_to_end(access.monitor(stream, name), f"{tmp_dir}/cp/{name}", f"t_{name}")
        want = access.monitor(batch, name)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name
    dos = _run_to_end(al.dos_alerts(stream), f"{tmp_dir}/cp/dos", "t_dos")
    assert dos.count() == al.dos_alerts(batch).count() == 12
    brute = _run_to_end(al.brute_force_alerts(stream), f"{tmp_dir}/cp/brute", "t_brute")
    want = al.brute_force_alerts(batch)
    assert brute.count() == want.count() == 60
    assert brute.exceptAll(want).count() == 0


def test_flood_alert_emitted_when_only_successes_follow(spark, tmp_dir):
    lines = [access_line(status=403) for _ in range(60)]
    lines += [access_line(when=T0 + dt.timedelta(seconds=10 * i), status=200) for i in range(1, 90)]
    _land(spark, f"{tmp_dir}/in", "p", lines)
    stream = sj.parsed_stream(read_feed_files(spark, f"{tmp_dir}/in", stream=True))
    assert _run_to_end(al.dos_alerts(stream), f"{tmp_dir}/cp", "t_flood").count() == 12


def test_restart_neither_loses_nor_repeats_windows(spark, tmp_dir):
    lines = _traffic()
    half = len(lines) // 2
    out, cp = f"{tmp_dir}/out", f"{tmp_dir}/cp"

    def run():
        stream = sj.parsed_stream(read_feed_files(spark, f"{tmp_dir}/in", stream=True))
        sj.write_monitor(access.status_monitor(stream), out, cp, available_now=True).awaitTermination()

    _land(spark, f"{tmp_dir}/in", "a", lines[:half])
    run()
    _land(spark, f"{tmp_dir}/in", "b", lines[half:], start_offset=half)
    _land(spark, f"{tmp_dir}/in", "c", [_sentinel()], start_offset=len(lines))
    run()
    run()
    got = read_written_csv(spark, out, WINDOWED_SCHEMA)
    want = access.status_monitor(parse_access_logs(message_lines(feed_rows(spark, lines))))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_late_rows_within_the_delay_count_and_later_ones_do_not(spark, tmp_dir):
    first = [access_line(when=T0 + dt.timedelta(seconds=s)) for s in range(0, 400, 5)]
    out, cp = f"{tmp_dir}/out", f"{tmp_dir}/cp"

    def run():
        stream = sj.parsed_stream(read_feed_files(spark, f"{tmp_dir}/in", stream=True))
        sj.write_monitor(access.status_monitor(stream), out, cp, available_now=True).awaitTermination()

    _land(spark, f"{tmp_dir}/in", "a", first)
    run()
    # Event time is now 395 s: windows ending at or before 385 s are closed.
    late = [access_line(when=T0 + dt.timedelta(seconds=390)),  # within the delay
            access_line(when=T0 + dt.timedelta(seconds=10)),   # its early windows are closed
            access_line(when=T0 + dt.timedelta(days=1))]
    _land(spark, f"{tmp_dir}/in", "b", late, start_offset=len(first))
    run()
    got = read_written_csv(spark, out, WINDOWED_SCHEMA)
    assert got.groupBy("window_start").count().where(F.col("count") > 1).count() == 0
    ending_400 = got.where(F.col("window_end") == T0 + dt.timedelta(seconds=400)).first()
    assert ending_400.hits == 61  # 60 rows in [100 s, 400 s) plus the row at 390 s
    ending_300 = got.where(F.col("window_end") == T0 + dt.timedelta(seconds=300)).first()
    assert ending_300.hits == 60  # the row at 10 s arrived after this window closed


def test_archive_is_exactly_once_across_restarts(spark, tmp_dir):
    lines = _traffic(60) + [access_line(extra=None)]
    half = len(lines) // 2
    out, cp = f"{tmp_dir}/archive", f"{tmp_dir}/cp"
    _land(spark, f"{tmp_dir}/in", "a", lines[:half])
    for step in range(3):
        if step == 1:
            _land(spark, f"{tmp_dir}/in", "b", lines[half:], start_offset=half)
        access_stream = parse_access_logs(message_lines(read_feed_files(spark, f"{tmp_dir}/in", stream=True)))
        sj.archive_access(access_stream, out, cp, available_now=True).awaitTermination()
    got = read_written_csv(spark, out, ACCESS_SCHEMA, header=False)
    want = parse_access_logs(message_lines(feed_rows(spark, lines)))
    assert got.count() == want.count() == len(lines) - 1
    assert got.exceptAll(want).count() == 0


def test_ranked_batches_are_replaced_on_retry(spark, tmp_dir):
    lines = _traffic(200) + [_sentinel()]
    _land(spark, f"{tmp_dir}/in", "a", lines)
    stream = sj.parsed_stream(read_feed_files(spark, f"{tmp_dir}/in", stream=True))
    sj.write_ranked_monitor(access.status_monitor(stream), f"{tmp_dir}/out", f"{tmp_dir}/cp",
                            available_now=True).awaitTermination()
    writer = sj.ranked_batch_writer(f"{tmp_dir}/out")
    batch = access.status_monitor(parse_access_logs(message_lines(feed_rows(spark, lines[:-1]))))
    writer(batch, 0)
    writer(batch, 0)  # a retried batch overwrites its folder
    folders = [d for d in os.listdir(f"{tmp_dir}/out") if d.startswith("batch_id=")]
    assert "batch_id=0" in folders
    again = spark.read.option("header", "true").csv(f"{tmp_dir}/out/batch_id=0")
    assert again.count() == batch.count()
    assert again.where(F.col("rank") == "1").count() == batch.select("window_start").distinct().count()


def test_monitor_job_writes_one_folder_per_output(spark, tmp_dir):
    lines = _traffic(200) + [_sentinel()]
    _land(spark, f"{tmp_dir}/in", "a", lines)
    records = read_feed_files(spark, f"{tmp_dir}/in", stream=True)
    queries = sj.run_monitors(records, f"{tmp_dir}/cp", "all", out=f"{tmp_dir}/out", available_now=True)
    for q in queries:
        q.awaitTermination()
    assert sorted(os.listdir(f"{tmp_dir}/out")) == sorted([*sj.OUTPUT_FOLDERS.values(), sj.ARCHIVE_FOLDER])
    status = spark.read.option("header", "true").csv(f"{tmp_dir}/out/status-watcher")
    assert status.columns[:3] == ["window_start", "window_end", "label"]
    assert spark.read.option("header", "true").csv(f"{tmp_dir}/out/ip-blacklist").count() == 60


def test_estimated_monitor_runs_on_a_stream(spark, tmp_dir):
    lines = _traffic(200) + [_sentinel()]
    _land(spark, f"{tmp_dir}/in", "a", lines)
    stream = with_request_url(sj.parsed_stream(read_feed_files(spark, f"{tmp_dir}/in", stream=True)))
    got = _run_to_end(sliding_traffic_approx(stream, F.col("url")), f"{tmp_dir}/cp", "t_approx")
    want = access.url_monitor(parse_access_logs(message_lines(feed_rows(spark, lines[:-1]))))
    assert got.count() == want.count()
    # few visitors per window: the sketch is exact at these counts
    assert got.exceptAll(want).count() == 0


def test_common_monitor_job_without_output_folder(spark, tmp_dir):
    lines = _traffic(100) + [_sentinel()]
    _land(spark, f"{tmp_dir}/in", "a", lines)
    records = read_feed_files(spark, f"{tmp_dir}/in", stream=True)
    queries = sj.run_monitors(records, f"{tmp_dir}/cp", "common", available_now=True)
    assert len(queries) == 5
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None
    assert sorted(os.listdir(f"{tmp_dir}/cp")) == sorted(["landed", "parsed", "written", *(sj.OUTPUT_FOLDERS[n] for n in access.COMMON_MONITORS)])


def test_unknown_monitor_set_fails(spark, tmp_dir):
    with pytest.raises(ValueError):
        sj.run_monitors(read_feed_files(spark, tmp_dir, stream=True), f"{tmp_dir}/cp", "some")


def test_replay_gives_the_same_rows(spark, tmp_dir):
    lines = _traffic(150) + [_sentinel()]
    _land(spark, f"{tmp_dir}/in", "a", lines)
    outputs = []
    for run in ("first", "second"):
        stream = sj.parsed_stream(read_feed_files(spark, f"{tmp_dir}/in", stream=True))
        sj.write_monitor(access.url_monitor(stream), f"{tmp_dir}/{run}", f"{tmp_dir}/cp-{run}",
                         available_now=True).awaitTermination()
        outputs.append(read_written_csv(spark, f"{tmp_dir}/{run}", WINDOWED_SCHEMA))
    assert outputs[0].count() > 0
    assert outputs[0].exceptAll(outputs[1]).count() == 0 and outputs[1].exceptAll(outputs[0]).count() == 0


def test_monitors_from_the_log_parsed_once(spark, tmp_dir):
    lines = _traffic(200) + [_sentinel()]
    _land(spark, f"{tmp_dir}/in", "a", lines)
    records = read_feed_files(spark, f"{tmp_dir}/in", stream=True)
    queries = sj.run_monitors(records, f"{tmp_dir}/cp", "common", out=f"{tmp_dir}/out", available_now=True,
                              landed=f"{tmp_dir}/parsed")
    assert len(queries) == 5
    for q in queries:
        q.awaitTermination()
    batch = parse_access_logs(message_lines(feed_rows(spark, lines[:-1])))
    got = sj.written_windows(spark, f"{tmp_dir}/out", "url").drop("batch_id")
    want = access.url_monitor(batch)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert spark.read.parquet(f"{tmp_dir}/parsed").count() == len(lines)


def test_arrival_time_monitor_on_a_stream(spark, tmp_dir):
    lines = _traffic(150)
    feed = feed_rows(spark, lines)
    sentinel = feed_rows(spark, [_sentinel()], start_offset=len(lines), arrival=T0 + dt.timedelta(days=1))
    feed.coalesce(1).write.parquet(f"{tmp_dir}/in/a")
    sentinel.coalesce(1).write.parquet(f"{tmp_dir}/in/b")
    stream = sj.parsed_stream(read_feed_files(spark, f"{tmp_dir}/in", stream=True), by_arrival=True)
    got = _run_to_end(access.status_monitor(stream, time_col="kafka_ts"), f"{tmp_dir}/cp", "t_arrival")
    batch = parse_access_logs(feed.select("kafka_ts", "value"), keep=("kafka_ts",))
    want = access.status_monitor(batch, time_col="kafka_ts")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    flood = _run_to_end(al.dos_alerts(stream, time_col="kafka_ts"), f"{tmp_dir}/cp2", "t_arrival_dos")
    assert flood.count() == al.dos_alerts(batch, time_col="kafka_ts").count()


def test_late_rows_count_in_every_window_still_open(spark, tmp_dir):
    first = [access_line(when=T0 + dt.timedelta(seconds=s)) for s in range(0, 400, 5)]
    errors = [access_line(when=T0 + dt.timedelta(seconds=395), status=403) for _ in range(50)]
    # Event time reaches 395 s, so windows ending by 385 s are closed when these arrive.
    late = [access_line(when=T0 + dt.timedelta(seconds=200)), access_line(when=T0 + dt.timedelta(seconds=372), status=403)]
    for step, lines in enumerate((first + errors, late, [_sentinel()])):
        _land(spark, f"{tmp_dir}/in", f"part{step}", lines, start_offset=1000 * step)
        stream = sj.parsed_stream(read_feed_files(spark, f"{tmp_dir}/in", stream=True))
        sj.write_monitor(access.status_monitor(stream), f"{tmp_dir}/out", f"{tmp_dir}/cp", available_now=True).awaitTermination()
        sj.write_monitor(al.dos_alerts(stream), f"{tmp_dir}/dos", f"{tmp_dir}/cp-dos", available_now=True).awaitTermination()
    batch = access.status_monitor(parse_access_logs(message_lines(feed_rows(spark, first + errors + late))))
    closed = F.col("window_end") <= T0 + dt.timedelta(seconds=385)
    got = read_written_csv(spark, f"{tmp_dir}/out", WINDOWED_SCHEMA)
    assert got.where(~closed).exceptAll(batch).count() == 0 == batch.where(~closed).exceptAll(got).count()
    before = access.status_monitor(parse_access_logs(message_lines(feed_rows(spark, first + errors))))
    assert got.where(closed).exceptAll(before).count() == 0
    # The late error is the 51st in the windows of 60 s that hold 372 s and 395 s.
    assert read_written_csv(spark, f"{tmp_dir}/dos", sj.ALERT_COLUMNS["dos"]).agg(F.min("errors"), F.max("errors")).first() == (51, 51)


def test_rows_without_a_url_close_the_url_windows(spark, tmp_dir):
    lines = _traffic(100)
    _land(spark, f"{tmp_dir}/in", "a", [*lines, access_line(when=T0 + dt.timedelta(days=1), request="-")])
    stream = sj.parsed_stream(read_feed_files(spark, f"{tmp_dir}/in", stream=True))
    batch = parse_access_logs(message_lines(feed_rows(spark, lines)))
    for name in ("url", "not_found"):
        got, want = _run_to_end(access.monitor(stream, name), f"{tmp_dir}/{name}", f"t_closed_{name}"), access.monitor(batch, name)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0, name


def test_console_shows_every_window_and_alert(spark, tmp_dir, capfd):
    _land(spark, f"{tmp_dir}/in", "a", [*_traffic(100), _sentinel()])
    for query in sj.run_monitors(read_feed_files(spark, f"{tmp_dir}/in", stream=True), f"{tmp_dir}/cp", "all", available_now=True):
        query.awaitTermination()
    assert capfd.readouterr().out.count(al.BRUTE_FORCE_MESSAGE) == 60


def test_monitor_jobs_write_every_window_once(spark, sf0001):
    got, want = sj.monitor_job_common(spark, sf0001), access.monitor_job_common(spark, sf0001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    out = sj.monitor_topic(spark, sf0001, "all")
    archive = read_written_csv(spark, f"{out}/{sj.ARCHIVE_FOLDER}", ACCESS_SCHEMA, header=False)
    parsed = access.access_parse(spark, sf0001)
    assert archive.count() == parsed.count() and archive.exceptAll(parsed).count() == 0
    alerts = sj.written_windows(spark, out, "brute_force").drop("batch_id")
    assert alerts.exceptAll(access.alert_brute_force(spark, sf0001)).count() == 0 < alerts.count()


def test_monitors_resume_with_late_rows_and_without_repeats(spark, tmp_dir):
    # Three arrivals: the second brings rows that are late but lie in windows still open, the third ends the topic.
    lines = _traffic(300)
    parts = [lines[:150] + lines[153:156], lines[150:153] + lines[156:], [access_line(when=T0 + dt.timedelta(minutes=40), request="GET /late HTTP/1.1")]]
    for k, part in enumerate(parts):
        _land(spark, f"{tmp_dir}/in", f"part-{k}", part, start_offset=1000 * k)
        records = read_feed_files(spark, f"{tmp_dir}/in", stream=True)
        for query in sj.run_monitors(records, f"{tmp_dir}/cp", "all", out=f"{tmp_dir}/out", available_now=True):
            query.awaitTermination()
    sj.finish_monitors(spark, f"{tmp_dir}/cp", "all", out=f"{tmp_dir}/out")
    batch = parse_access_logs(message_lines(feed_rows(spark, sum(parts, []))))
    for name in sj.ALL_OUTPUTS:
        got, want = sj.written_windows(spark, f"{tmp_dir}/out", name), sj._output(batch, name)
        assert got.select("batch_id").distinct().count() > 1 or name == "dos"
        got = got.drop("batch_id")
        assert got.count() == want.count() and got.exceptAll(want).count() == 0, name


def test_alerts_sent_and_held_back(spark, sf0001):
    attacks = parse_access_logs(message_lines(read_table(spark, sf0001, "attack_feed")))
    last = attacks.agg(F.unix_seconds(F.max("ts"))).first()[0]
    want = al.brute_force_alerts(attacks).withColumn("emitted", F.unix_seconds("window_end") + 10 <= last)
    got = sj.alert_brute_force_stream(spark, sf0001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0 and got.select("emitted").distinct().count() == 2


def test_later_batches_skip_old_parts_of_the_landed_log(spark, tmp_dir):
    _land(spark, f"{tmp_dir}/in", "a", _traffic(300))
    sj.land_parsed(read_feed_files(spark, f"{tmp_dir}/in", stream=True), f"{tmp_dir}/log", f"{tmp_dir}/cp", available_now=True).awaitTermination()
    # A log that was landed without the column by which Spark skips.
    spark.read.parquet(f"{tmp_dir}/log").drop("second").write.partitionBy("day").parquet(f"{tmp_dir}/older")
    after = int((T0 - dt.datetime(1970, 1, 1)).total_seconds()) + 300
    recent, same = (ClosedWindows(spark, f"{tmp_dir}/{log}", lambda rows: rows.withColumn("window_end", F.col("ts")), None, "", size=60).windows(after, None)
                    for log in ("log", "older"))
    assert f"GreaterThanOrEqual(second,{after - 60})" in recent._jdf.queryExecution().executedPlan().toString()
    assert 0 < recent.count() < 300 and recent.exceptAll(same).count() == same.exceptAll(recent).count() == 0
