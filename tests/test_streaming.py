"""Streaming session windows on small arrival days built here: late rows, a stop and restart, a repeated batch."""

import random
from datetime import datetime, timedelta

from storeledger.sources.tables import schema_of
from storeledger.streaming import sessions
from storeledger.streaming.sessions import SessionWriter, read_session_activity, start_session_activity_stream


def _land(spark, folder, rows):
    """Rows (id, time, type, dt), or with user and session, as one folder for each arrival day."""
    full = [(i, *(who or (1, "s1")), kind, when, 7, "p", 5, "mobile", "x", "search", "north,a", dt) for i, when, kind, dt, *who in rows]
    columns = "behavior_id, user_id, session_id, behavior_type, behavior_time, item_id, page_id, stay_time, device_type, browser_type, referrer_type, location, dt"
    types = {f.name: f.dataType.simpleString() for f in spark.createDataFrame([], schema_of("user_behavior")).schema}
    schema = ", ".join(f"{c} {types[c]}" for c in columns.split(", "))
    spark.createDataFrame(full, schema).write.mode("append").partitionBy("dt").parquet(folder)


def test_stream_drops_late_rows_and_resumes(spark, tmp_path):
    landing, target, ck = str(tmp_path / "landing"), str(tmp_path / "target"), str(tmp_path / "ck")
    _land(spark, landing, [(1, "2023-05-01 10:00:00", "view", "2023-05-01"), (2, "2023-05-01 10:10:00", "click", "2023-05-01"),
                           (2, "2023-05-01 10:10:00", "click", "2023-05-01"),
                           (3, "2023-05-01 10:45:00", "cart", "2023-05-02"), (4, "2023-05-01 09:00:00", "view", "2023-05-02"),
                           (5, "2023-05-01 09:50:00", "view", "2023-05-02"), (6, "N/A", "view", "2023-05-02"),
                           (8, "2023-05-01 09:35:00", "click", "2023-05-02")])
    start_session_activity_stream(spark, landing, target, ck).awaitTermination()
    _land(spark, landing, [(7, "2023-05-01 12:00:00", "order", "2023-05-03")])
    start_session_activity_stream(spark, landing, target, ck).awaitTermination()
    start_session_activity_stream(spark, landing, target, ck).awaitTermination()
    rows = read_session_activity(spark, target).collect()
    got = {(r.window_start.strftime("%H:%M"), tuple(r.behaviors)) for r in rows}
    assert len(rows) == len(got)
    # the 09:00 row is more than 30 minutes behind 10:10 and is dropped; 09:50 is kept;
    # 09:35 is late too, though its window is still open
    assert ("09:30", ("view",)) in got
    assert ("10:00", ("view", "click")) in got
    assert all(w != "09:00" for w, _ in got)
    # windows ending at or before 11:30 (last kept time 12:00 minus 30 minutes) are complete
    assert ("10:30", ("cart",)) in got
    assert all(w != "12:00" for w, _ in got)


def _made_up_clicks(seed):
    rng, start, rows = random.Random(seed), datetime(2023, 5, 1), []
    for i in range(400):
        day = rng.randrange(8)
        when = start + timedelta(days=day, minutes=rng.randrange(24 * 60) if rng.random() < 0.7 else 23 * 60 + rng.randrange(60))
        dt = (start + timedelta(days=day + (rng.random() < 0.2))).strftime("%Y-%m-%d")
        rows.append((i, when.strftime("%Y-%m-%d %H:%M:%S"), rng.choice(["view", "click", "share"]), dt, rng.choice([1, 2, None]), rng.choice("ab")))
    return rows + rows[::10]


def _plain_windows(rows):
    """Windows of the rows that are in time, judged one arrival day after another."""
    half, seen, windows = timedelta(minutes=30), None, {}
    for day in sorted({r[3] for r in rows}):
        own = {(r[0], datetime.fromisoformat(r[1]), *r[2:]) for r in rows if r[3] == day and r[4] and r[2] != "share"}
        for i, when, kind, _, *who in own:
            if seen is None or when >= seen - half:
                windows.setdefault((*who, when - timedelta(minutes=when.minute % 30)), []).append((when, i, kind))
        seen = max([r[1] for r in own] + [seen] * (seen is not None))
    return {(*key, tuple(kind for *_, kind in sorted(own))) for key, own in windows.items() if key[2] + half <= seen - half}


def test_batches_of_any_size_give_the_same_windows(spark, tmp_path):
    for seed in (1, 2):
        rows = _made_up_clicks(seed)
        days = sorted({r[3] for r in rows})
        want = _plain_windows(rows)
        for cuts in ([len(days)], [1, 2, 5, len(days)]):
            run = tmp_path / f"{seed}-{len(cuts)}"
            for first, last in zip([0, *cuts], cuts):
                _land(spark, str(run / "landing"), [r for r in rows if r[3] in days[first:last]])
                start_session_activity_stream(spark, str(run / "landing"), str(run / "target"), str(run / "ck")).awaitTermination()
            found = [(r.user_id, r.session_id, r.window_start, tuple(r.behaviors)) for r in read_session_activity(spark, str(run / "target")).collect()]
            assert len(found) == len(want) and set(found) == want


def test_repeated_batch_replaces_its_windows(spark, tmp_path):
    rows = _made_up_clicks(3)
    _land(spark, str(tmp_path / "landing"), rows)
    days = sorted({r[3] for r in rows})
    writer, landed = SessionWriter(str(tmp_path / "target")), spark.read.schema(schema_of("user_behavior")).parquet(str(tmp_path / "landing"))
    writer(landed.where(landed.dt <= days[3]), 0)
    for _ in range(2):
        writer(landed.where(landed.dt > days[3]), 1)
        assert read_session_activity(spark, str(tmp_path / "target")).count() == len(_plain_windows(rows))


def test_limits():
    assert sessions.late_limits([("b", 50), ("a", 100), ("c", None), ("d", 300)], None, 30) == ({"b": 70, "c": 70, "d": 70}, 300)
    assert sessions.late_limits([("e", None)], 300, 30) == ({"e": 270}, 300)
    assert sessions.late_limits([], None, 30) == ({}, None)
