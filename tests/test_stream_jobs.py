"""Streaming jobs equal their batch forms; replays, restarts and timed runs count nothing twice."""

from __future__ import annotations

import collections
import os
import time

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from valence.plans import status_jobs as J
from valence.plans import stream_jobs as S
from valence.sources import tables as T
from valence.sources.lexicon import load_lexicon
from valence.streaming import runner
from valence.streaming.scoring import message_texts, scored_rows, window_totals

TABLES = data_dir("sf0.01")


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def batch_counts(spark):
    return rows(S.record_polarity_windows(spark, TABLES))


def test_stream_counts_equal_batch(spark, batch_counts, capsys):
    got = rows(S.stream_polarity_counts(spark, TABLES))
    assert got == batch_counts
    assert "positive=" in capsys.readouterr().out


def test_history_equals_batch_with_small_batches(spark, batch_counts):
    assert rows(S.stream_count_history(spark, TABLES)) == batch_counts


def test_history_takes_all_waiting_files_in_one_batch(spark, batch_counts, scratch):
    folder, work = os.path.join(scratch, "waiting_files"), os.path.join(scratch, "waiting_work")
    for name in ("messages", "lexicon_entries"):
        T.read_table(spark, TABLES, name).repartition(6).write.parquet(f"{folder}/{name}.parquet")
    assert rows(S.stream_count_history(spark, folder, work=work)) == batch_counts
    assert runner.read_history(spark, f"{work}/history").select("batch_id").distinct().count() == 1


def test_replayed_batch_overwrites_its_partition(spark, scratch):
    lexicon = load_lexicon(T.lexicon_entries(spark, TABLES))
    records = T.messages(spark, TABLES)
    history = os.path.join(scratch, "replay_history")
    counts = window_totals(scored_rows(message_texts(records, "social.posts"), lexicon, "timestamp", "text"))
    runner.write_batch_partition(counts, 0, history)
    once = rows(runner.merged_history(spark, history))
    runner.write_batch_partition(counts, 0, history)
    assert rows(runner.merged_history(spark, history)) == once


def test_timed_run_ends_after_the_batch_in_flight(spark, batch_counts, scratch):
    """The table is one file, so its one batch is complete however short the run is."""
    got = rows(S.stream_bounded_run(spark, TABLES, duration=0.5, run_once=False, work=os.path.join(scratch, "timed")))
    assert got == batch_counts


def test_run_over_present_input_ignores_the_duration(spark, batch_counts, scratch):
    folder = os.path.join(scratch, "many_files")
    T.messages(spark, TABLES).repartition(12).write.parquet(f"{folder}/messages.parquet")
    records = T.stream_table(spark, folder, "messages", max_files_per_trigger=1)
    work = os.path.join(scratch, "many_batches")
    got = S.run_polarity_counts(spark, records, load_lexicon(T.lexicon_entries(spark, TABLES)), work, duration=0.1, console=False)
    assert rows(got) == batch_counts
    assert runner.read_history(spark, f"{work}/history").select("batch_id").distinct().count() == 12


def test_batch_that_fails_after_its_write_counts_once(spark, batch_counts, scratch, monkeypatch):
    work = os.path.join(scratch, "failed_batch")
    write = runner.write_batch_partition

    def write_then_fail(*args):
        write(*args)
        raise OSError("lost after the write")

    monkeypatch.setattr(runner, "write_batch_partition", write_then_fail)
    with pytest.raises(Exception, match="lost after the write"):
        S.stream_bounded_run(spark, TABLES, work=work)
    assert rows(runner.merged_history(spark, f"{work}/history")) == batch_counts
    monkeypatch.undo()
    assert rows(S.stream_bounded_run(spark, TABLES, work=work)) == batch_counts


@pytest.mark.parametrize("job", [S.stream_running_totals, S.stream_status_polarity_windows, S.stream_message_decode,
                                 S.stream_message_quarantine, S.stream_status_publish, S.stream_count_history])
def test_timed_jobs_equal_their_run_once_form(spark, job):
    assert rows(job(spark, TABLES, run_once=False, duration=0.5)) == rows(job(spark, TABLES))


def test_restart_without_new_input_changes_nothing(spark, batch_counts, scratch):
    work = os.path.join(scratch, "restart")
    first = rows(S.stream_polarity_counts(spark, TABLES, work=work, console=False))
    again = rows(S.stream_polarity_counts(spark, TABLES, work=work, console=False))
    assert first == again == batch_counts


def test_status_stream_equals_flagship(spark):
    assert rows(S.stream_status_polarity_windows(spark, TABLES)) == rows(J.english_polarity_windows(spark, TABLES))


def test_running_totals_are_the_overall_sums(spark, batch_counts):
    want = collections.Counter()
    for r in batch_counts:
        want[r[2]] += r[3]
    assert dict(rows(S.stream_running_totals(spark, TABLES))) == {"positive": want["positive"],
                                                                  "negative": want["negative"]}


def test_watermark_windows_never_exceed_full_counts(spark, batch_counts):
    full = {(r[0], r[2]): r[3] for r in batch_counts}
    got = rows(S.stream_watermark_windows(spark, TABLES))
    assert got
    for r in got:
        assert r[3] <= full[(r[0], r[2])]


def test_decode_stream_equals_batch(spark):
    assert rows(S.stream_message_decode(spark, TABLES)) == rows(J.message_decode(spark, TABLES))


def test_quarantine_holds_null_and_invalid_payloads(spark):
    got = S.stream_message_quarantine(spark, TABLES)
    records = T.messages(spark, TABLES).where("topic = 'social.posts'")
    want = records.where(F.col("value").isNull() | ~F.is_valid_utf8(F.col("value").cast("string")))
    assert got.count() == want.count()
    assert {r["issue"] for r in got.collect()} <= {"null_value", "invalid_utf8"}


def test_stream_publish_keeps_every_delivery(spark):
    got = S.stream_status_publish(spark, TABLES)
    statuses = T.statuses(spark, TABLES)
    want = statuses.where("lang = 'en' AND text IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL")
    assert got.count() == want.count()
    assert got.select("status_id").distinct().count() == J.status_publish(spark, TABLES).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_counts_match_sql(spark, folder):
    from conftest import assert_same, duck
    tables = data_dir(folder)
    assert_same(S.record_polarity_windows(spark, tables), duck(tables), S.STREAM_POLARITY_COUNTS_SQL)


def test_stream_sql_statements(spark):
    from conftest import assert_same, duck
    con = duck(TABLES)
    assert_same(S.message_roundtrip(spark, TABLES), con, S.MESSAGE_ROUNDTRIP_SQL)
    assert_same(S.stream_running_totals(spark, TABLES), con, S.STREAM_RUNNING_TOTALS_SQL)
    assert_same(S.stream_message_quarantine(spark, TABLES), con, S.STREAM_MESSAGE_QUARANTINE_SQL)
    assert_same(S.stream_status_publish(spark, TABLES), con, S.STREAM_STATUS_PUBLISH_SQL)


def test_decode_repairs_only_invalid_bytes(spark):
    """Deleting U+FFFD from the decoded text gives the payload's valid bytes, in order."""
    got = {(r["partition"], r["offset"]): r["text"] for r in J.message_decode(spark, TABLES).collect()}
    raw = T.messages(spark, TABLES).where("topic = 'social.posts'").collect()
    assert len(got) == len(raw)
    for r in raw:
        value = bytes(r["value"]) if r["value"] is not None else b""
        assert got[(r["partition"], r["offset"])].replace("�", "") == \
            value.decode("utf-8", "ignore").replace("�", "")


def _write_records(folder, name, rows):
    """One Parquet file of broker records: (seconds after the start, text)."""
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    table = pa.table({
        "key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array([t.encode() for _, t in rows], pa.binary()),
        "topic": ["social.posts"] * len(rows),
        "partition": pa.array([0] * len(rows), pa.int32()),
        "offset": pa.array(list(range(len(rows))), pa.int64()),
        "timestamp": pa.array([t0 + dt.timedelta(seconds=s) for s, _ in rows], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(rows), pa.int32()),
    })
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_watermark_drops_records_behind_it(spark, scratch):
    import datetime as dt
    folder = os.path.join(scratch, "late_records")
    lexicon = T.lexicon_entries(spark, TABLES).where("polarity = 'positive' AND word NOT LIKE ';%' AND word <> ''")
    word = sorted(r["word"] for r in lexicon.select("word").distinct().collect() if r["word"].islower())[0]
    lexicon_dir = os.path.join(folder, "lexicon_entries.parquet")
    T.lexicon_entries(spark, TABLES).write.mode("overwrite").parquet(lexicon_dir)
    # Invented records: the first file reaches second 200, the second holds a
    # record far ahead (moving the watermark) and one far behind it.
    _write_records(folder, "messages-1", [(100, word), (105, f"{word} x"), (200, "plain text")])
    time.sleep(1.5)       # the file source orders new files by modification time
    _write_records(folder, "messages-2", [(1000, word), (50, word)])
    got = S.stream_watermark_windows(spark, folder, lateness="60 seconds",
                                     work=os.path.join(scratch, "late_work"), max_files_per_trigger=1)
    rows = {(r["window_start"], r["polarity"]): r["n"] for r in got.collect()}
    t0 = dt.datetime(2026, 3, 2)
    assert rows[(t0 + dt.timedelta(seconds=100), "positive")] == 2
    assert rows[(t0 + dt.timedelta(seconds=200), "positive")] == 0
    assert (t0 + dt.timedelta(seconds=50), "positive") not in rows


def test_hot_copy_and_hot_window_stay_exact(spark, scratch):
    """One post delivered as a third of all rows and one crowded window still count exactly."""
    import datetime as dt
    from conftest import assert_same, duck
    folder = os.path.join(scratch, "skewed")
    statuses = T.statuses(spark, TABLES)
    hot = statuses.where("lang = 'en' AND text IS NOT NULL").orderBy("status_id").limit(1)
    n = statuses.count()
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("_copy")).drop("_copy")
    crowded = (statuses.where("lang = 'en'").dropDuplicates(["status_id"]).limit(500)
               .withColumn("status_id", F.col("status_id") + F.lit(10 ** 15))
               .withColumn("created_at", F.lit(dt.datetime(2026, 3, 4, 12, 0, 5))))
    statuses.unionByName(copies).unionByName(crowded).repartition(8) \
        .write.mode("overwrite").parquet(os.path.join(folder, "statuses.parquet"))
    T.lexicon_entries(spark, TABLES).write.mode("overwrite").parquet(os.path.join(folder, "lexicon_entries.parquet"))
    assert_same(J.english_polarity_windows(spark, folder), duck(folder), J.ENGLISH_POLARITY_WINDOWS_SQL)
    assert_same(J.lexicon_scores(spark, folder), duck(folder), J.LEXICON_SCORES_SQL)


def test_arrival_time_counts_hold_every_record(spark, batch_counts):
    got = rows(S.stream_polarity_counts(spark, TABLES, arrival=True, console=False))
    windows = {r[0] for r in got}
    assert 1 <= len(windows) <= 2        # one trigger, possibly straddling a window edge
    totals = collections.Counter()
    for r in got:
        totals[r[2]] += r[3]
    want = collections.Counter()
    for r in batch_counts:
        want[r[2]] += r[3]
    assert totals == want


def test_stream_reads_tables_stored_as_folders(spark, scratch):
    folder = os.path.join(scratch, "folder_tables")
    T.messages(spark, TABLES).repartition(3).write.mode("overwrite").parquet(os.path.join(folder, "messages.parquet"))
    T.lexicon_entries(spark, TABLES).write.mode("overwrite").parquet(os.path.join(folder, "lexicon_entries.parquet"))
    got = rows(S.stream_polarity_counts(spark, folder, console=False, work=os.path.join(scratch, "folder_work")))
    assert got == rows(S.record_polarity_windows(spark, folder))
