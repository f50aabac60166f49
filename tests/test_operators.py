"""Edge cases and properties of the batch operators, on rows built in the test."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from cabcast.functions.codec import message_key
from cabcast.functions.geo import grid_cell, pixel_xy
from cabcast.functions.stats import quantile_bucket
from cabcast.operators import cleaning, demand, forecasts, permutation, profiling
from cabcast.plans import jobs, replay
from cabcast.sources.messages import decode_messages
from cabcast.sources.trips import RAW_TRIP_SCHEMA, MissingColumnError, load_trip_records, normalize_trips

BASE = dict(
    vendor_name="V1", Trip_Pickup_DateTime="2009-01-27 10:00:00", Trip_Dropoff_DateTime="2009-01-27 10:20:00",
    Passenger_Count=1, Trip_Distance=2.0, Start_Lon=-73.98, Start_Lat=40.75, End_Lon=-73.95, End_Lat=40.77,
    Rate_Code=None, store_and_forward=None, Payment_Type="CASH", Fare_Amt=10.0, surcharge=0.5, mta_tax=None,
    Tip_Amt=1.0, Tolls_Amt=0.0, Total_Amt=11.5,
)


def raw_rows(spark, *changes):
    rows = []
    for ch in changes:
        r = dict(BASE)
        r.update(ch)
        rows.append(tuple(r[f.name] for f in RAW_TRIP_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def test_cleaning_edges(spark):
    cases = [
        ({"Trip_Distance": 0.1}, False),
        ({"Trip_Distance": 0.11}, True),
        ({"Trip_Distance": float("nan")}, True),
        ({"Trip_Distance": None}, False),
        ({"Trip_Dropoff_DateTime": "2009-01-27 10:00:00"}, False),
        ({"Trip_Dropoff_DateTime": "2009-01-27 09:59:00"}, False),
        ({"Trip_Dropoff_DateTime": "2009-01-27 13:00:00"}, True),
        ({"Trip_Dropoff_DateTime": "2009-01-27 13:00:01"}, False),
        ({"Start_Lon": -74.3, "Start_Lat": 40.5}, True),
        ({"Start_Lon": -73.7, "Start_Lat": 40.9}, True),
        ({"Start_Lon": -73.68, "Start_Lat": 40.92}, False),
        ({"Start_Lon": None}, False),
        ({"Start_Lat": float("nan")}, False),
        ({"Trip_Pickup_DateTime": "2009/01/27 10:00"}, False),
        ({"Trip_Pickup_DateTime": ""}, False),
    ]
    for change, kept in cases:
        out = cleaning.clean_trips(normalize_trips(raw_rows(spark, change))).count()
        assert out == (1 if kept else 0), change


def test_repeated_rows_stay_and_spelling_is_accepted(spark):
    raw = raw_rows(spark, {}, {}).withColumnRenamed("Trip_Distance", "Trip_distance")
    assert cleaning.clean_trips(normalize_trips(raw)).count() == 2
    with pytest.raises(MissingColumnError):
        normalize_trips(raw.drop("Start_Lat"))


def test_period_is_half_open(spark):
    raw = raw_rows(
        spark,
        {"Trip_Pickup_DateTime": "2009-01-27 00:00:00"},
        {"Trip_Pickup_DateTime": "2009-02-01 00:00:00"},
        {"Trip_Pickup_DateTime": "2009-01-31 23:59:59"},
    )
    assert cleaning.trips_in_period(normalize_trips(raw)).count() == 2


def test_grid_cells_and_keys(spark):
    df = spark.createDataFrame([(40.75, -73.984, 40.756), (40.73, -73.986, 40.754)], "lat double, lon double, lat2 double")
    rows = df.select(
        grid_cell("lat").alias("c"), grid_cell("lon").alias("cx"), grid_cell("lat2").alias("cy"),
        message_key("lon", "lat2").alias("k"),
    ).collect()
    assert [r["c"] for r in rows] == [4075, 4072]
    assert {(r["cx"], r["cy"]) for r in rows} == {(-7399, 4075)}
    assert [r["k"] for r in rows] == ["-73.98:40.76", "-73.99:40.75"]


def test_pixels(spark):
    df = spark.createDataFrame([(-74.30, 40.95), (-73.65, 40.45), (-73.985, 40.755)], "lon double, lat double")
    x, y = pixel_xy("lon", "lat")
    assert [(r[0], r[1]) for r in df.select(x, y).collect()] == [(0, 0), (2199, 1599), (1065, 623)]


def test_quantile_bucket_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (5.0,), (6.0,)], "v double")
    assert [r[0] for r in df.select(quantile_bucket("v", [1, 1, 5])).collect()] == [0, 2, 2, 3]


def _events(spark, times, lon=-73.985, lat=40.755):
    rows = [(dt.datetime(2009, 1, 27, *t), lon, lat) for t in times]
    return spark.createDataFrame(rows, "pickup_datetime timestamp, start_lon double, start_lat double")


def test_exact_lags_skip_gaps(spark):
    ev = _events(spark, [(0, 16), (0, 17), (0, 31), (0, 46), (0, 47), (0, 48), (1, 1), (1, 31)])
    lagged = demand.demand_features(demand.demand_lags(ev))
    got = sorted((r["window_start"].strftime("%H:%M"), r["trip_count"], r["lag_1"], r["lag_2"]) for r in lagged.collect())
    assert got == [("00:45", 3, 1.0, 2.0), ("01:00", 1, 3.0, 1.0)]
    via_demand = demand.demand_features(demand.exact_lags(demand.zone_demand(ev)))
    assert sorted(tuple(r) for r in via_demand.collect()) == sorted(tuple(r) for r in lagged.select(via_demand.columns).collect())


def test_calendar_flags(spark):
    ev = _events(spark, [(7, 5)]).union(
        spark.createDataFrame([(dt.datetime(2009, 1, 31, 23, 0), -73.985, 40.755)], "pickup_datetime timestamp, start_lon double, start_lat double")
    )
    rows = {r["window_start"].day: r for r in demand.zone_demand(ev).collect()}
    assert (rows[27]["dayofweek"], rows[27]["is_weekend"], rows[27]["is_rush_hour"]) == (3, 0, 1)
    assert (rows[31]["dayofweek"], rows[31]["is_weekend"], rows[31]["is_late_night"]) == (7, 1, 1)


def test_decoder_drops_bad_payloads(spark):
    # Payloads below are made up for the test, including the broken ones.
    good = {"pickup_datetime": "2009-01-27 00:01:00", "start_lon": -73.9, "start_lat": 40.7}
    payloads = [
        json.dumps(good),
        json.dumps({**good, "extra": "été", "n": 1}),
        json.dumps({"start_lat": 40.7, "pickup_datetime": "2009-01-27 00:01:00", "start_lon": -73.9}),
        json.dumps({**good, "start_lon": "-73.9"}),
        json.dumps({**good, "start_lon": None}),
        json.dumps({k: v for k, v in good.items() if k != "start_lat"}),
        json.dumps({**good, "pickup_datetime": "27/01/2009 00:01"}),
        json.dumps({**good, "start_lon": "NaN"}),
        json.dumps([good]),
        "null", "", "not json", '{"pickup_datetime": "2009-01-2',
        '{"pickup_datetime": "2009-01-27 00:01:00", "start_lon": NaN, "start_lat": 40.7}',
    ]
    df = spark.createDataFrame([(p.encode(),) for p in payloads] + [(None,)], "value binary")
    out = decode_messages(df, keep=())
    assert out.count() == 3


def test_latest_forecast_version(spark):
    t = dt.datetime(2009, 1, 27, 1, 0)
    e = t + dt.timedelta(minutes=15)
    rows = [(t, e, -73.99, 40.75, 1.0, 5.0), (t, e, -73.99000000000001, 40.75, 3.0, 5.0),
            (t, e, -73.99, 40.750000000000004, 3.0, 6.0), (t, e, -73.99, 40.75, 3.0, 6.0)]
    log = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, zone_lon double, zone_lat double, trip_count double, prediction double")
    [r] = forecasts.latest_forecasts(log).collect()
    assert (r["zone_lon"], r["zone_lat"], r["trip_count"], r["prediction"], r["versions"]) == (-73.99, 40.75, 3.0, 6.0, 4)


def test_permutation_keeps_rows_and_values(spark):
    n = 5000
    df = spark.range(n).select(
        F.col("id"), F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise((F.col("id") * 7919) % 1000).cast("double").alias("v")
    )
    a = permutation.permute_column(df, "v", seed=42, bucket_rows=1000)
    b = permutation.permute_column(df, "v", seed=42, bucket_rows=1000)
    assert a.count() == n
    assert sorted((r["v"] is None, r["v"] or 0) for r in a.select("v").collect()) == \
        sorted((r["v"] is None, r["v"] or 0) for r in df.select("v").collect())
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    joined = df.alias("o").join(a.alias("p"), "id").select(F.corr("o.v", "p.v")).first()[0]
    assert abs(joined) < 0.1
    assert sorted(r["id"] for r in a.select("id").collect()) == list(range(n))


def test_sample_is_sub_multiset_with_bounded_size(spark):
    df = spark.range(20000).select((F.col("id") % 50).alias("k"))
    s = cleaning.sample_rows(df, 0.1, 42)
    n = s.count()
    assert abs(n - 2000) <= 5 * math.sqrt(20000 * 0.1 * 0.9) + 1
    assert s.exceptAll(df).count() == 0
    assert sorted(r[0] for r in s.collect()) == sorted(r[0] for r in cleaning.sample_rows(df, 0.1, 42).collect())


def test_sequence_numbers_every_row_in_order(spark):
    rows = [(dt.datetime(2009, 1, 27) + dt.timedelta(seconds=(i * 7919) % 3000), float(i % 5), 40.0) for i in range(3000)]
    ev = spark.createDataFrame(rows, "pickup_datetime timestamp, start_lon double, start_lat double").repartition(5)
    got = replay.first_events(ev, limit=0).orderBy("seq").collect()
    assert [r["seq"] for r in got] == list(range(1, 3001))
    keys = [(r["pickup_datetime"], r["start_lon"], r["start_lat"]) for r in got]
    assert keys == sorted(keys)
    top = replay.first_events(ev, limit=10).orderBy("seq").collect()
    assert [(r["pickup_datetime"], r["start_lon"]) for r in top] == [(k[0], k[1]) for k in keys[:10]]
    with pytest.raises(replay.EmptyReplayError):
        replay.first_events(ev.limit(0))


def test_column_profile_accuracy(spark, smallest):
    raw = spark.read.parquet(f"{smallest}/trip_records.parquet")
    prof = {r["column_name"]: r for r in profiling.column_profile(raw).collect()}
    assert len(prof) == len(raw.columns)
    n = raw.count()
    for c in raw.columns:
        exact = raw.select(c).dropna().distinct().count()
        assert abs(prof[c]["approx_distinct"] - exact) <= max(1, 0.05 * exact), c
    vals = sorted(r[0] for r in raw.select("Fare_Amt").collect() if r[0] is not None and not math.isnan(r[0]))
    for p, key in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        v = prof["Fare_Amt"][key]
        lo = sum(1 for x in vals if x < v)
        hi = sum(1 for x in vals if x <= v)
        target = math.ceil(p * len(vals))
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert prof["vendor_name"]["min_text"] == raw.agg(F.min("vendor_name")).first()[0]


def test_trip_quantile_rank_error(spark, smallest):
    from cabcast.plans import tables

    trips = tables.trips(spark, smallest)
    rows = profiling.trip_quantiles(trips).filter("measure = 'fare'").collect()
    vals = sorted(r[0] for r in trips.select("fare_amt").collect() if r[0] is not None and not math.isnan(r[0]))
    n = len(vals)
    for r in rows:
        assert r["n"] == n
        lo = sum(1 for x in vals if x < r["value"]) + 1
        hi = sum(1 for x in vals if x <= r["value"])
        target = math.ceil(r["probability"] * n)
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_table_overview(spark, smallest):
    raw = spark.read.parquet(f"{smallest}/trip_records.parquet")
    rows = profiling.table_overview(raw).collect()
    assert [r["column_name"] for r in rows] == raw.columns
    assert [r["position"] for r in rows] == list(range(1, 19))
    assert {r["row_count"] for r in rows} == {raw.count()}
    assert rows[1]["data_type"] == "string" and rows[3]["data_type"] == "bigint" and rows[4]["data_type"] == "double"


def test_split_counts_always_four_rows(spark):
    empty = spark.createDataFrame([], "split string")
    assert {r["split"]: r["row_count"] for r in demand.split_counts(empty).collect()} == {
        "train": 0, "validation": 0, "test": 0, "train_validation": 0}


def test_export_frames_written_in_window_order(spark, smallest, tmp_path):
    from cabcast.plans import report, tables

    out = str(tmp_path / "frames")
    frames = report.export_forecast_frames(spark, tables.forecast_log(spark, smallest), out)
    lines = []
    import glob

    for f in sorted(glob.glob(f"{out}/part-*")):
        with open(f) as fh:
            lines += [json.loads(x) for x in fh if x.strip()]
    windows = [x["window"] for x in lines]
    assert windows == sorted(windows) and len(windows) == len(set(windows)) == frames.count()
    for x in lines:
        pts = [(p["lon"], p["lat"]) for p in x["points"]]
        assert pts == sorted(pts)


@pytest.mark.parametrize("max_bracket", [100, 1000, 10**7])
def test_exact_quantiles_match_brute_force(spark, max_bracket):
    from cabcast.functions.stats import exact_quantiles

    vals = [((i * 7919) % 10007) / 100.0 for i in range(20000)] + [5.0] * 3000 + [float(i % 7) for i in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(6)
    srt = sorted(vals)
    probs = [0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, "x", probs, accuracy=100, max_bracket=max_bracket)
    for p in probs:
        assert got[p] == srt[max(1, math.ceil(p * len(srt))) - 1], p


def test_distinct_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "b")], "k int, v string")
    assert profiling.distinct_rows(df).count() == 3
    assert profiling.distinct_rows(df, ["k"]).count() == 3


def test_assembled_vector_equals_feature_array(spark, smallest):
    from pyspark.ml.functions import vector_to_array

    from cabcast.plans import jobs, models

    frame = jobs.model_frame(spark, smallest)
    a = models.assemble_features(frame).select("window_start", "zone_lon", "zone_lat", vector_to_array("features").alias("f"))
    b = demand.feature_vectors(frame).select("window_start", "zone_lon", "zone_lat", F.col("features").alias("f"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_written_events_read_back_in_order(spark, smallest, tmp_path):
    from cabcast.plans import tables
    from cabcast.sources.events import read_events

    out = str(tmp_path / "events")
    table, count = replay.prepare_stream_events(spark, tables.trips(spark, smallest), out)
    back = read_events(spark, out)
    assert back.count() == count == table.count()
    import glob

    import pyarrow.parquet as pq

    times = []
    for f in sorted(glob.glob(f"{out}/data-*/part-*.parquet")):
        times += pq.read_table(f).column("pickup_datetime").to_pylist()
    assert times == sorted(times) and len(times) == count
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        read_events(spark, str(tmp_path / "missing")).count()


def test_event_messages_keys_and_values(spark):
    rows = [(dt.datetime(2009, 1, 27, 0, 2, 20), -73.865449, 40.834363), (dt.datetime(2009, 1, 27, 0, 3, 0), -74.0, 40.7)]
    ev = spark.createDataFrame(rows, "pickup_datetime timestamp, start_lon double, start_lat double")
    msgs = replay.event_messages(replay.first_events(ev)).orderBy("seq").collect()
    assert [m["key"] for m in msgs] == ["-73.87:40.83", "-74.0:40.7"]
    first = json.loads(msgs[0]["value"])
    assert first == {"pickup_datetime": "2009-01-27 00:02:20", "start_lon": -73.865449, "start_lat": 40.834363}
    assert [m["seq"] for m in msgs] == [1, 2]


def test_fill_domain_zero_fills_and_drops_outside(spark):
    from cabcast.operators.reports import fill_domain

    counts = spark.createDataFrame([(1, 5), (3, 2), (30, 9), (None, 4)], "hour int, trip_count long")
    got = sorted(tuple(r) for r in fill_domain(counts, "hour", range(5)).collect())
    assert got == [(0, 0), (1, 5), (2, 0), (3, 2), (4, 0)]


def test_duplicate_stats_sample(spark):
    df = spark.range(4000).select((F.col("id") % 1000).alias("k"))
    full = profiling.duplicate_stats(df).first()
    assert (full["total_rows"], full["distinct_rows"], full["duplicate_rows"], full["duplicate_pct"]) == (4000, 1000, 3000, 75.0)
    part = profiling.duplicate_stats(df, fraction=0.5).first()
    assert part["total_rows"] < 4000 and part["distinct_rows"] <= part["total_rows"]


def test_write_predictions_appends(spark, tmp_path):
    from cabcast.streaming.forecaster import PREDICTION_COLS, write_predictions

    t = dt.datetime(2009, 1, 27, 1, 0)
    row = (t, t + dt.timedelta(minutes=15), -73.99, 40.75, 3.0, 1.0, 2.0, 2.5, -0.5, 0.5)
    df = spark.createDataFrame([row], "window_start timestamp, window_end timestamp, zone_lon double, zone_lat double, "
                               "trip_count double, lag_1 double, lag_2 double, prediction double, error double, abs_error double")
    out = str(tmp_path / "preds")
    write_predictions(df, out)
    write_predictions(df, out)
    back = spark.read.parquet(out)
    assert back.count() == 2 and back.columns == PREDICTION_COLS


@pytest.mark.parametrize("value", [
    b"{'pickup_datetime': '2009-01-27 00:01:00', 'start_lon': 1.0, 'start_lat': 2.0}",
    b'{"pickup_datetime": "2009-01-27 00:01:00", "start_lon": 1.0, "start_lat": 2.0} tail',
    b'{"pickup_datetime": "2009-01-27 00:01:00", "start_lon": 1.0, "start_lat": 2.0}{}',
    b'{"pickup_datetime": "2009-01-27 00:01:00\\n", "start_lon": 1.0, "start_lat": 2.0}',
    b'{"pickup_datetime": "2009-01-27 00:01:00", "start_lon": 1.0, "start_lat": 2.0, "x": "\xff"}',
])
def test_decoder_rejects_what_is_not_strict_json(spark, value):
    """Deliberately malformed payloads, made up for the test."""
    from cabcast.sources.messages import decode_messages

    good = b'{"pickup_datetime": "2009-01-27 00:01:00", "start_lon": 1.0, "start_lat": 2.0}'
    rows = spark.createDataFrame([(0, 1, bytearray(good)), (0, 2, bytearray(value))], "partition int, offset long, value binary")
    assert [r["offset"] for r in decode_messages(rows).collect()] == [1]


def test_unusable_parameters_are_reported(spark):
    import datetime as dt

    from cabcast.plans.models import rejected_params

    at = dt.datetime(2020, 1, 1)
    texts = ['{"regParam": "NaN"}', "{'regParam': 1}", '{"regParam": 1} tail', '{"regParam": 1}']
    rows = spark.createDataFrame([("linear", t, at) for t in texts], "family string, params string, saved_at timestamp")
    assert sorted(r["params"] for r in rejected_params(rows).collect()) == sorted(texts[:3])


def test_pair_density_counts_by_direction(spark):
    import datetime as dt

    from cabcast.operators.geo import pair_density

    a, b, t = (-73.985, 40.755), (-73.975, 40.765), dt.datetime(2009, 1, 27, 8, 5)
    rows = [(t, *a, *b), (t, *a, *b), (t, *b, *a), (t, *a, *a), (None, *a, *b), (t, *a, 0.0, 0.0), (t, *a, None, 40.7)]
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp, start_lon double, start_lat double, end_lon double, end_lat double")
    got = sorted(tuple(r) for r in pair_density(trips).collect())
    assert got == [(8, -73.99, 40.75, -73.99, 40.75, 1), (8, -73.99, 40.75, -73.98, 40.76, 2), (8, -73.98, 40.76, -73.99, 40.75, 1)]


def test_sample_does_not_depend_on_file_splits(spark, smallest):
    raw = spark.read.parquet(f"{smallest}/trip_records.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    seen = []
    try:
        for size in ("128m", "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            seen.append(cleaning.sample_rows(raw, 0.1).selectExpr("count(*)", "bit_xor(xxhash64(*))").first())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert seen[0] == seen[1] and abs(seen[0][0] / raw.count() - 0.1) < 0.03


@pytest.mark.parametrize("points", ["pickup", "pair"])
def test_capped_map_sample_covers_the_whole_table(spark, smallest, tmp_path, points):
    trips = load_trip_records(spark, f"{smallest}/trip_records.parquet")
    every = cleaning.map_points_sample(trips, points, fraction=1.0)
    capped = cleaning.map_points_sample(trips.repartition(4), points, fraction=1.0, cap=200)
    assert every.columns == ["lon", "lat", "end_lon", "end_lat"] and capped.count() == 200
    assert capped.exceptAll(every).isEmpty()
    # Rows of the first and the last tenth of the table are both shown.
    numbered = spark.range(10_000).selectExpr("-74 + id / 1e6 AS start_lon", "40.7 AS start_lat").repartition(4, "start_lon")
    lon = [r["lon"] for r in cleaning.map_points_sample(numbered, fraction=1.0, cap=200).collect()]
    assert len(lon) == 200 and min(lon) < -73.999 and max(lon) > -73.991


def test_period_reaches_the_scan(spark, smallest):
    plan = jobs.trips_in_period(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(Trip_Pickup_DateTime,2009-01-27 00:00:00)" in plan
