"""Streaming jobs: copies across batches count once, restarts resume, finals equal the batch results."""

import datetime as dt
import uuid

import pytest

from playrank.operators import sessions as ops
from playrank.streaming import libraries, sessions
from playrank.streaming.runner import read_stream
from playrank.operators import catalog as cat
from playrank.sources.tables import PLAY_SESSIONS, LIBRARY_PAYLOADS

T0 = dt.datetime(2026, 10, 1)


def _sessions():
    """Sessions made up for the test: copies (some across files), late ones, a reset clock."""
    rows = []
    for i in range(60):
        start = T0 + dt.timedelta(hours=i)
        minutes = None if i % 11 == 0 else 30 + i
        delay = dt.timedelta(days=5) if i % 13 == 0 else dt.timedelta(minutes=5)
        received = start + dt.timedelta(minutes=minutes or 0) + delay
        rows.append((1000 + i, 7 + i % 3, 10 * (i % 4 + 1), start, minutes, received))
    rows.append((2000, 9, 10, dt.datetime(1970, 1, 1), 20, T0 + dt.timedelta(hours=30)))
    rows.sort(key=lambda r: r[5])
    return rows


def _land(spark, rows, folder, n_files):
    size = -(-len(rows) // n_files)
    parts = [rows[i:i + size] for i in range(0, len(rows), size)]
    # Redeliver the last session of each file at the start of the next one.
    for i in range(1, len(parts)):
        parts[i] = [parts[i - 1][-1]] + parts[i]
    paths = []
    for i, part in enumerate(parts):
        path = f"{folder}/file-{i:04d}"
        spark.createDataFrame(part, PLAY_SESSIONS).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture()
def run(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def _two_runs(spark, run, job, rows, n_files=4):
    """Land half the files, run, land the rest, run again from the same checkpoint."""
    staged = _land(spark, rows, f"{run}/staged", n_files)
    landing = f"{run}/landing"
    for i, p in enumerate(staged):
        if i == len(staged) // 2:
            job(read_stream(spark, f"{landing}/*", "play_sessions"))
        spark.read.parquet(p).write.parquet(f"{landing}/file-{i:04d}")
    return job(read_stream(spark, f"{landing}/*", "play_sessions"))


def test_dedupe_sink_holds_each_session_once(spark, run):
    rows = _sessions()
    out = _two_runs(spark, run, lambda s: sessions.session_dedupe_stream(s, f"{run}/sink", f"{run}/cp"), rows)
    assert sorted(out.collect()) == sorted(spark.createDataFrame(rows, PLAY_SESSIONS).distinct().collect())


def test_sessions_out_of_arrival_order_are_kept(spark, run):
    # Files days apart arrive newest first, each with a copy of a session from the one before.
    rows = sorted(_sessions(), key=lambda r: r[-1], reverse=True)
    rows = [(*r[:-1], r[-1] - dt.timedelta(days=3 * (i // 5))) for i, r in enumerate(dict.fromkeys(rows))]
    batch = spark.createDataFrame(rows, PLAY_SESSIONS).dropDuplicates(["session_id"])
    rows = [tuple(r) for r in batch.collect()]
    out = _two_runs(spark, run, lambda s: sessions.playtime_totals_stream(s, f"{run}/totals", f"{run}/cp"), rows)
    assert sorted(out.collect()) == sorted(ops.playtime_totals(spark.createDataFrame(rows, PLAY_SESSIONS)).collect())


def test_daily_minutes_and_audit(spark, run):
    rows = _sessions()
    out = _two_runs(
        spark, run,
        lambda s: sessions.daily_app_minutes_stream(s, f"{run}/daily", f"{run}/audit", f"{run}/cp"),
        rows,
    )
    batch = spark.createDataFrame(rows, PLAY_SESSIONS).distinct()
    kept = batch.where(~ops.is_late(batch))
    assert sorted(out.collect()) == sorted(ops.daily_app_minutes(kept).collect())
    late = {r.session_id for r in ops.late_sessions(batch).collect()}
    assert 2000 in late and 1000 in late
    assert late.isdisjoint({r.session_id for r in kept.collect()})


def test_a_repeated_micro_batch_replaces_what_it_wrote(spark, run):
    rows = _sessions()
    batches = [spark.createDataFrame(part, PLAY_SESSIONS) for part in (rows[:30], rows[20:50], rows[40:])]
    landed = sessions.LandedSessions(spark, f"{run}/landed")
    first = [sorted(landed.land(b, i).collect()) for i, b in enumerate(batches[:2])]
    assert sorted(landed.land(batches[1], 1).collect()) == first[1] and first[1]
    landed.land(batches[2], 2)
    assert sorted(landed.read().collect()) == sorted(spark.createDataFrame(rows, PLAY_SESSIONS).distinct().collect())


def test_totals_upsert(spark, run):
    rows = _sessions()
    out = _two_runs(
        spark, run, lambda s: sessions.playtime_totals_stream(s, f"{run}/totals", f"{run}/cp"), rows
    )
    batch = spark.createDataFrame(rows, PLAY_SESSIONS).distinct()
    assert sorted(out.collect()) == sorted(ops.playtime_totals(batch).collect())


def test_library_stream_upsert_equals_refresh(spark, run):
    # Library responses made up for the test, in fetch order.
    bodies = [
        (1, 7, T0, '{"response":{"games":[{"appid":1},{"appid":2}]}}'),
        (2, 8, T0, '{"response":{"games":[{"appid":5}]}}'),
        (3, 7, T0 + dt.timedelta(days=1), '{"response":{"games":[{"appid":3}]}}'),
        (4, 7, T0 + dt.timedelta(days=2), None),
        (5, 8, T0 + dt.timedelta(days=2), '{"response":{}}'),
        (6, 9, T0 + dt.timedelta(days=3), '{"response":{"games":[{"appid":4},{"appid":4},{"appid":null}]}}'),
    ]
    landing = f"{run}/landing"
    for i, b in enumerate(bodies):
        spark.createDataFrame([b], LIBRARY_PAYLOADS).write.parquet(f"{landing}/file-{i:04d}")
        if i == 2:
            libraries.library_stream_upsert(
                read_stream(spark, f"{landing}/*", "library_payloads"), f"{run}/lib", f"{run}/cp"
            )
    out = libraries.library_stream_upsert(
        read_stream(spark, f"{landing}/*", "library_payloads"), f"{run}/lib", f"{run}/cp"
    )
    expected = cat.library_refresh(spark.createDataFrame(bodies, LIBRARY_PAYLOADS))
    assert sorted(out.collect()) == sorted(expected.collect()) == sorted([(7, 3, 3), (9, 4, 6)])


def test_late_session_audit_equals_batch(spark, run):
    rows = _sessions()
    out = _two_runs(
        spark, run,
        lambda s: sessions.late_session_audit_stream(s, f"{run}/audit", f"{run}/cp"),
        rows,
    )
    batch = spark.createDataFrame(rows, PLAY_SESSIONS)
    assert sorted(out.collect()) == sorted(ops.late_sessions(batch).collect())
