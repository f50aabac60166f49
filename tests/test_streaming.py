"""The streaming forecaster: lateness per record, batch-size independence and restarts."""

import datetime as dt
import json
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabcast.sources.messages import message_stream, read_messages
from cabcast.streaming.forecaster import ZoneForecastStream
from cabcast.streaming.lateness import mark_late

PUBLISHED = dt.datetime(2026, 3, 2, 10, 0, 0)


def write_batches(folder, batches, start_offset=0):
    """Write one Parquet file of landed records per batch (made-up events)."""
    os.makedirs(folder, exist_ok=True)
    offset = start_offset
    for i, events in enumerate(batches):
        rows = []
        for ts, lon, lat in events:
            payload = {"pickup_datetime": ts.strftime("%Y-%m-%d %H:%M:%S"), "start_lon": lon, "start_lat": lat}
            rows.append({
                "key": None, "value": json.dumps(payload).encode(), "topic": "trips", "partition": 0,
                "offset": offset, "timestamp": PUBLISHED + dt.timedelta(seconds=offset), "timestampType": 0,
            })
            offset += 1
        table = pa.Table.from_pylist(rows, schema=pa.schema([
            ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
            ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
        ]))
        pq.write_table(table, os.path.join(folder, f"batch-{start_offset + i:05d}.parquet"))
        # File streams pick new files up in modification order.
        t = PUBLISHED.timestamp() + start_offset + i
        os.utime(os.path.join(folder, f"batch-{start_offset + i:05d}.parquet"), (t, t))
    return offset


def at(h, m):
    return dt.datetime(2009, 1, 27, h, m)


ZONE = (-73.985, 40.755)
SCENARIO = [
    [at(0, 1), at(0, 16), at(0, 17), at(0, 31), at(0, 46)],
    [at(0, 47), at(1, 1), at(1, 31)],
    [at(2, 50)],
    [at(2, 51)],
    [at(0, 32), at(0, 48)],
    [at(9, 0)],
]


def scenario_batches():
    return [[(t, *ZONE) for t in b] for b in SCENARIO]


def run(spark, folder, root, per_trigger=1, **settings):
    fc = ZoneForecastStream(root, **settings)
    fc.run_available(message_stream(spark, folder, max_files_per_trigger=per_trigger))
    return fc


def lag_rows(spark, fc):
    return sorted((r["window_start"].strftime("%H:%M"), r["trip_count"], r["lag_1"], r["lag_2"])
                  for r in fc.lag_features(spark).collect())


def test_scenario_final_rows(spark, tmp_path):
    folder = str(tmp_path / "in")
    write_batches(folder, scenario_batches())
    fc = run(spark, folder, str(tmp_path / "state"))
    fc.finish(spark)
    assert lag_rows(spark, fc) == [("00:30", 1, 2.0, 1.0), ("00:45", 3, 1.0, 2.0), ("01:00", 1, 3.0, 1.0)]
    status = {r["window_start"].strftime("%H:%M"): r["status"] for r in fc.status(spark).collect()}
    assert status["00:30"] == "before_start" and status["00:45"] == "ready" and status["01:30"] == "missing_lag"
    counts = {r["window_start"].strftime("%H:%M"): r["trip_count"] for r in fc.final_counts(spark).collect()}
    assert counts["00:30"] == 1 and counts["00:45"] == 3


def test_scenario_one_batch_equals_many(spark, tmp_path):
    many, one = str(tmp_path / "many"), str(tmp_path / "one")
    write_batches(many, scenario_batches())
    write_batches(one, [[e for b in scenario_batches() for e in b]])
    a = run(spark, many, str(tmp_path / "s1"))
    a.finish(spark)
    b = run(spark, one, str(tmp_path / "s2"), per_trigger=None)
    b.finish(spark)
    assert sorted(tuple(r) for r in a.final_counts(spark).collect()) == sorted(tuple(r) for r in b.final_counts(spark).collect())


def test_restart_keeps_counts_and_lags(spark, tmp_path):
    folder = str(tmp_path / "in")
    batches = scenario_batches()
    next_offset = write_batches(folder, batches[:3])
    root = str(tmp_path / "state")
    run(spark, folder, root)
    write_batches(folder, batches[3:], start_offset=next_offset)
    fc = run(spark, folder, root)
    fc.finish(spark)
    assert lag_rows(spark, fc) == [("00:30", 1, 2.0, 1.0), ("00:45", 3, 1.0, 2.0), ("01:00", 1, 3.0, 1.0)]


def brute_force_counts(records, lateness=7200):
    """Per-record rule in plain Python over decoded records in publish order."""
    counts = {}
    running = None
    for r in sorted(records, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        secs = int(r["pickup_datetime"].replace(tzinfo=dt.timezone.utc).timestamp())
        wstart = secs // 900 * 900
        if running is None or wstart + 900 > running - lateness:
            key = (math.floor(r["start_lon"] / 0.01), math.floor(r["start_lat"] / 0.01), wstart)
            counts[key] = counts.get(key, 0) + 1
        running = secs if running is None else max(running, secs)
    return counts


@pytest.mark.parametrize("folder", ["smallest", "odd"])
def test_mark_late_matches_brute_force(spark, request, folder):
    from cabcast.operators.demand import zone_window_counts
    from cabcast.sources.messages import decode_messages
    from cabcast.streaming.lateness import ORDER_COLS

    data_dir = request.getfixturevalue(folder)
    decoded = decode_messages(read_messages(spark, f"{data_dir}/trip_messages.parquet"), keep=ORDER_COLS)
    expected = brute_force_counts([r.asDict() for r in decoded.collect()])
    kept = mark_late(decoded).filter("NOT late")
    got = {(r["cell_x"], r["cell_y"], r["wsec"]): r["trip_count"] for r in zone_window_counts(kept).collect()}
    assert got == expected


def test_landed_table_in_several_batches(spark, smallest, tmp_path):
    """The small landed table replayed in eight files gives the one-batch result."""
    records = read_messages(spark, f"{smallest}/trip_messages.parquet").orderBy("timestamp", "partition", "offset")
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    rows = records.collect()
    step = math.ceil(len(rows) / 8)
    schema = records.schema
    for i in range(8):
        part = spark.createDataFrame(rows[i * step:(i + 1) * step], schema)
        part.coalesce(1).write.mode("overwrite").parquet(str(tmp_path / f"tmp{i}"))
        [name] = [f for f in os.listdir(tmp_path / f"tmp{i}") if f.endswith(".parquet")]
        os.link(tmp_path / f"tmp{i}" / name, os.path.join(folder, f"batch-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"batch-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    many = run(spark, folder, str(tmp_path / "many"))
    many.finish(spark)
    one = run(spark, f"{smallest}/trip_messages.parquet", str(tmp_path / "one"), per_trigger=None)
    one.finish(spark)
    assert sorted(tuple(r) for r in many.final_counts(spark).collect()) == \
        sorted(tuple(r) for r in one.final_counts(spark).collect())
    metrics = many.metrics(spark).collect()
    assert len(metrics) >= 2


def test_backfill_equals_stream_for_in_order_trips(spark, tmp_path):
    from pyspark.sql import functions as F

    from cabcast.operators import cleaning
    from cabcast.plans import models, replay, tables, training
    from tests.conftest import data_root

    trips = tables.trips(spark, os.path.join(data_root(), "sf0.01"))
    events = replay.first_events(cleaning.clean_trips(trips), limit=0)
    records = replay.event_messages(events).select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("trips").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
        (F.lit(PUBLISHED).cast("timestamp") + F.make_interval(secs=F.col("seq").cast("int"))).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    folder = str(tmp_path / "landed")
    records.coalesce(1).write.parquet(folder)

    split = training.training_frame(trips)
    # The law is about equality, so any fitted model will do.
    model = models.fit_family(split, "linear").model

    fc = ZoneForecastStream(str(tmp_path / "state"), model)
    fc.run_available(message_stream(spark, folder))
    fc.finish(spark)
    streamed = fc.predictions(spark).filter(F.col("window_start") < F.lit(dt.datetime(2009, 2, 1)))
    batch = training.backfill_forecast(trips, model)

    def rows(df):
        return sorted(
            (r["window_start"], r["zone_lon"], r["zone_lat"], r["trip_count"], r["lag_1"], r["lag_2"], round(r["prediction"], 9))
            for r in df.collect()
        )

    got, expected = rows(streamed), rows(batch)
    assert got == expected and len(got) > 0
    keys = [(r[0], r[1], r[2]) for r in got]
    assert len(keys) == len(set(keys))


def test_batch_without_decodable_events(spark, tmp_path):
    """A micro-batch holding only broken payloads (made up here) changes nothing."""
    folder = str(tmp_path / "in")
    batches = scenario_batches()
    offset = write_batches(folder, batches[:2])
    junk = pa.Table.from_pylist(
        [{"key": None, "value": b"not json", "topic": "trips", "partition": 0, "offset": offset,
          "timestamp": PUBLISHED + dt.timedelta(seconds=offset), "timestampType": 0}],
        schema=pa.schema([
            ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
            ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
        ]),
    )
    path = os.path.join(folder, "batch-00002a.parquet")
    pq.write_table(junk, path)
    os.utime(path, (PUBLISHED.timestamp() + 1.5, PUBLISHED.timestamp() + 1.5))
    write_batches(folder, batches[2:], start_offset=offset + 1)
    fc = run(spark, folder, str(tmp_path / "state"))
    fc.finish(spark)
    assert lag_rows(spark, fc) == [("00:30", 1, 2.0, 1.0), ("00:45", 3, 1.0, 2.0), ("01:00", 1, 3.0, 1.0)]


def write_records(folder, name, records):
    """One file of landed records: (seconds after the start of publishing, topic partition, offset, pickup); made-up events."""
    os.makedirs(folder, exist_ok=True)
    rows = [
        {
            "key": None, "topic": "trips", "partition": part, "offset": offset, "timestampType": 0,
            "timestamp": PUBLISHED + dt.timedelta(seconds=second),
            "value": json.dumps({"pickup_datetime": f"{ts:%Y-%m-%d %H:%M:%S}", "start_lon": ZONE[0], "start_lat": ZONE[1]}).encode() if ts else b"not json",
        }
        for second, part, offset, ts in records
    ]
    schema = pa.schema([
        ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
    ])
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    os.utime(path, (PUBLISHED.timestamp() + int(name), PUBLISHED.timestamp() + int(name)))


def final(spark, fc):
    return sorted((f"{r['window_start']:%H:%M}", r["trip_count"]) for r in fc.final_counts(spark).collect())


def test_batch_of_late_events_passes(spark, tmp_path):
    folder = str(tmp_path / "in")
    for i, ts in enumerate([at(0, 1), at(5, 0), at(0, 2), at(5, 1)]):
        write_records(folder, str(i), [(i, 0, i, ts)])
    fc = run(spark, folder, str(tmp_path / "state"))
    fc.finish(spark)
    assert final(spark, fc) == [("00:00", 1), ("05:00", 2)]


def test_interleaved_partitions_count_alike_in_any_batches(spark, tmp_path):
    first = [(0, 0, 0, at(0, 1)), (2, 0, 1, at(5, 0)), (6, 0, 2, at(0, 3))]
    second = [(1, 1, 0, at(0, 2)), (3, 1, 1, at(0, 4)), (5, 1, 2, at(5, 1))]
    results = []
    for name, batches in {"one": [first + second], "two": [first, second], "other": [second, first]}.items():
        for i, records in enumerate(batches):
            write_records(str(tmp_path / name), str(i), records)
        fc = run(spark, str(tmp_path / name), str(tmp_path / f"{name}-state"), partitions=2)
        fc.finish(spark)
        results.append(final(spark, fc))
    # The third and fourth events of 00:00 were published after a pickup five hours later.
    assert results == [[("00:00", 2), ("05:00", 2)]] * 3


def test_finish_then_resume_leaves_one_row_a_window(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "state")
    write_records(folder, "0", [(0, 0, 0, at(1, 1))])
    run(spark, folder, root).finish(spark)
    write_records(folder, "1", [(1, 0, 1, None)])
    run(spark, folder, root)
    write_records(folder, "2", [(2, 0, 2, at(1, 2))])
    fc = run(spark, folder, root)
    fc.finish(spark)
    assert final(spark, fc) == [("01:00", 2)]


def test_state_stays_bounded_and_paths_may_have_a_scheme(spark, tmp_path):
    folder = str(tmp_path / "in")
    for i in range(8):
        write_records(folder, str(i), [(i, 0, i, at(3 * (i % 7), 1) + dt.timedelta(days=i // 7))])
    fc = run(spark, folder, f"file:{tmp_path}/state")
    sizes = [spark.read.parquet(fc.path("open", e)).count() + spark.read.parquet(fc.path("slots", e)).count() for e in range(8)]
    assert max(sizes[4:]) <= max(sizes[:4])
    fc.finish(spark)
    assert len(final(spark, fc)) == 8
