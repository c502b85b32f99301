"""Streams over a small inbox: per-window counts, top words, restarts and exactly-once landing."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F
from rows import rows_of

from quarry.streaming import backlog, sessions
from quarry.streaming.ingest import read_landed, start_line_ingest
from quarry.streaming.wordcount import WordCountStream

BASE = dt.datetime(2026, 3, 15, 8, 0, 0, tzinfo=dt.timezone.utc)


def _text_file(folder, name, lines, seconds):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("".join(line + "\n" for line in lines))
    stamp = (BASE + dt.timedelta(seconds=seconds)).timestamp()
    os.utime(path, (stamp, stamp))


def test_counts_reset_per_window_and_survive_restart(spark, scratch):
    # Inbox files made up for the test.
    inbox = os.path.join(scratch, "inbox")
    stream = WordCountStream(spark, inbox, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    _text_file(inbox, "d1/f1.txt", ["a b a", ""], 1)
    _text_file(inbox, "d1/f2.txt", ["  b  "], 5)
    stream.start(available_now=True, max_files_per_trigger=1).awaitTermination()
    _text_file(inbox, "d2/f3.txt", ["a c"], 25)
    stream.start(available_now=True, max_files_per_trigger=1).awaitTermination()
    stream.start(available_now=True).awaitTermination()  # a restart with nothing new adds nothing
    stream.finish()
    w0, w1 = dt.datetime(2026, 3, 15, 8, 0, 0), dt.datetime(2026, 3, 15, 8, 0, 20)
    assert rows_of(stream.counts()) == sorted([(w0, "a", 2), (w0, "b", 2), (w1, "a", 1), (w1, "c", 1)], key=repr)
    top = rows_of(stream.top_words())
    assert top == sorted([(w0, 1, "a", 2), (w0, 2, "b", 2), (w1, 1, "a", 1), (w1, 2, "c", 1)], key=repr)


def test_late_file_of_a_published_window_counts_after_a_stop(spark, scratch):
    # Inbox files made up for the test.
    inbox, folders = os.path.join(scratch, "inbox"), (os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    stream = WordCountStream(spark, inbox, *folders)
    _text_file(inbox, "f1.txt", ["a a"], 1)
    _text_file(inbox, "f2.txt", ["c"], 25)
    stream.start(available_now=True).awaitTermination()
    assert [r[2] for r in rows_of(stream.top_words())] == ["a"]
    for i in range(3):
        _text_file(inbox, f"late{i}.txt", ["b"], 3)
    stream.start(available_now=True, max_files_per_trigger=1).awaitTermination()
    restarted = WordCountStream(spark, inbox, *folders)
    restarted.finish()
    assert [r[1:] for r in rows_of(restarted.top_words().orderBy("batch_start", "rank"))] == [(1, "b", 3), (2, "a", 2), (1, "c", 1)]
    assert len([f for f in os.listdir(os.path.join(scratch, "out", "ledger")) if f.startswith("batch_id=")]) <= 3


def test_backlog_is_taken_by_size(spark, scratch, monkeypatch):
    # Inbox files made up for the test.
    inbox = os.path.join(scratch, "inbox")
    for i in range(70):
        _text_file(inbox, f"f{i}.txt", ["a b"], i)
    for limit, batches in ((backlog.BATCH_BYTES, 1), (4 * 35, 2)):
        monkeypatch.setattr(backlog, "BATCH_BYTES", limit)
        out, checkpoint = (os.path.join(scratch, f"{name}-{limit}") for name in ("out", "checkpoint"))
        stream = WordCountStream(spark, inbox, out, checkpoint)
        stream.start(available_now=True).awaitTermination()
        stream.finish()
        assert len([name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()]) == batches
        assert stream.counts().groupBy("word").sum("count").count() == 2
        assert stream.counts().agg(F.sum("count")).first()[0] == 140


def test_line_ingest_lands_each_line_once(spark, scratch):
    # Feed records made up for the test.
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    lines = [("f1", 0, "  spaced\tline "), ("f1", 1, ""), ("f2", 0, "x")]
    for i, name in enumerate(["f1", "f2"]):
        with open(os.path.join(inbox, f"{name}.json"), "w") as fh:
            for f, n, text in lines:
                if f == name:
                    fh.write(json.dumps({"file_name": f, "line_no": n, "arrived_at": f"2026-03-15T08:00:0{i}.123456Z", "line": text}) + "\n")
        start_line_ingest(spark, inbox, table, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    start_line_ingest(spark, inbox, table, ckpt, available_now=True).awaitTermination()
    got = rows_of(read_landed(spark, table))
    assert [(r[0], r[1], r[3]) for r in got] == sorted(lines, key=repr)
    assert {r[2] for r in got} == {dt.datetime(2026, 3, 15, 8, 0, 0, 123456), dt.datetime(2026, 3, 15, 8, 0, 1, 123456)}


def _sessions(dates):
    """Brute force: runs of dates without a gap of more than seven days."""
    found = []
    for day in sorted(set(dates)):
        if found and day - found[-1][-1] <= sessions.GAP_DAYS:
            found[-1].append(day)
        else:
            found.append([day])
    return [[run[0], run[-1], len(run)] for run in found]


def test_settled_state_gives_the_same_sessions_as_all_dates():
    chance = random.Random(2)
    for _ in range(300):
        past, dates, closed, seen, reach = [], [], [], [], 0
        for _ in range(12):
            new = [chance.randint(reach, reach + 25) for _ in range(chance.randint(0, 3))]
            seen += new
            reach += chance.randint(0, 9)
            done, past, dates = sessions.settle(past, sorted({*dates, *new}), reach)
            closed += done
            assert closed + sessions.sessions_of(past, dates) == _sessions(seen)
            assert all(day >= reach for day in dates) and (not past or past[1] + sessions.GAP_DAYS >= reach)


def test_device_sessions_survive_late_and_repeated_rows_and_restarts(spark, scratch):
    # A log made up for the test: (report day, arrival in days after the first of March, device).
    rows = [(1, 1.5, "a"), (1, 1.6, "a"), (8, 8.2, "a"), (20, 20.1, "a"), (14, 21.0, "a"), (2, 2.5, "b"), (11, 11.5, "b"), (11, 11.5, None), (3, 15.0, "b"), (5, 16.0, "b"), (30, 30.5, "c")]
    log = spark.createDataFrame(rows, "day int, after double, user_id string").select(
        F.date_add(F.lit("2026-02-28").cast("date"), F.col("day")).alias("report_date"),
        "user_id",
        F.lit("p").alias("package"),
        F.timestamp_micros((F.unix_micros(F.expr("timestamp'2026-02-28 00:00:00'")) + F.col("after") * 86_400_000_000).cast("long")).alias("received_at"),
    )
    start = dt.date(2026, 2, 28)
    want = sorted((user, start + dt.timedelta(first), start + dt.timedelta(last), days) for user, all_days in {"a": [1, 8, 20, 14], "b": [2, 11, 5], "c": [30]}.items() for first, last, days in _sessions(all_days))
    for name, cuts in {"whole": [99], "in parts": [2, 12, 20.5, 99]}.items():
        low = 0
        for high in cuts:
            arrived = F.unix_micros("received_at") - F.unix_micros(F.expr("timestamp'2026-02-28 00:00:00'"))
            log.where((arrived >= low * 86_400_000_000) & (arrived < high * 86_400_000_000)).write.mode("append").parquet(f"{scratch}/{name}/inbox")
            low = high
            for query in sessions.start_device_sessions(spark, f"{scratch}/{name}/inbox", f"{scratch}/{name}/out", f"{scratch}/{name}/checkpoint", available_now=True):
                query.awaitTermination()
        assert sorted(tuple(row) for row in sessions.read_sessions(spark, f"{scratch}/{name}/out").collect()) == want
        assert [(r.user_id, r.report_date.day) for r in spark.read.parquet(f"{scratch}/{name}/out/too_late").collect()] == [("b", 3)]
