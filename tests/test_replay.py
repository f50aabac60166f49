"""Topics kept as files, state in Spark's own store, late events, coming windows and saved models."""

import datetime as dt
import os
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cabcast.operators import cleaning, demand, geo
from cabcast.plans import jobs, models, replay, tables, training
from cabcast.sources import topic
from cabcast.sources.messages import decode_messages, message_stream, read_messages
from cabcast.streaming.archive import archive_events, distinct_events
from cabcast.streaming.forecaster import ZoneForecastStream
from cabcast.streaming.lateness import with_running_max
from cabcast.streaming.watermarked import closing_message, run_to_table, watermarked_lags
from tests.conftest import data_root
from tests.test_streaming import SCENARIO, ZONE, at, write_batches

WEEK = (dt.datetime(2009, 1, 27), dt.datetime(2009, 2, 1))


@pytest.fixture(scope="module")
def events(spark, smallest):
    return replay.replay_events(tables.trips(spark, smallest)).cache()


def test_topic_keeps_order_keys_and_offsets(spark, events, tmp_path):
    """Two publications of several slices each: offsets go on, and time never runs backwards."""
    path = str(tmp_path / "topic")
    messages = replay.event_messages(replay.first_events(events, 0)).cache()
    n = messages.count()
    assert topic.publish(messages.where("seq <= 50"), path, size=20) == 50
    assert topic.publish(messages.where("seq > 50"), path, size=100) == n - 50
    assert topic.publish(messages.where("seq < 0"), path) == 0
    records = read_messages(spark, path).orderBy("timestamp").collect()
    sent = [(r["key"], r["value"]) for r in messages.orderBy("seq").collect()]
    assert [(r["key"].decode(), r["value"].decode()) for r in records] == sent
    offsets, homes = defaultdict(list), defaultdict(set)
    for r in records:
        offsets[r["partition"]].append(r["offset"])
        homes[bytes(r["key"])].add(r["partition"])
    assert len(offsets) > 1 and all(x == list(range(len(x))) for x in offsets.values())
    assert all(len(p) == 1 for p in homes.values())


def test_published_topic_replays_to_the_same_counts(spark, smallest, events, tmp_path):
    path = str(tmp_path / "topic")
    sent = replay.publish_to_files(events, path)
    assert sent.columns == ["seq", "key", "value"] and sent.count() == events.count()
    stream = ZoneForecastStream(str(tmp_path / "state"), partitions=4)
    stream.run_available(message_stream(spark, path, max_files_per_trigger=2))
    stream.finish(spark)
    assert set(stream.final_counts(spark).collect()) == set(demand.zone_demand(events).collect())


def test_publishing_nothing_is_an_error(events, tmp_path):
    with pytest.raises(replay.EmptyReplayError):
        replay.publish_to_files(events.limit(0), str(tmp_path / "topic"))


def test_state_store_keeps_lags_over_a_restart(spark, tmp_path):
    """The made-up scenario in order: stopped after each file, closed at last by a message."""
    folder, out, ordered = str(tmp_path / "in"), str(tmp_path / "out"), sorted(t for batch in SCENARIO for t in batch)
    offset = 0
    for batch in (ordered[:5], ordered[5:9], ordered[9:]):
        offset = write_batches(folder, [[(t, *ZONE) for t in batch]], offset)
        lags = watermarked_lags(decode_messages(message_stream(spark, folder)).select("pickup_datetime", "start_lon", "start_lat"))
        run_to_table(lags, out, str(tmp_path / "progress"))
    topic.publish(closing_message(spark, 1, ordered[-1]), folder)
    rows = run_to_table(lags, out, str(tmp_path / "progress")).dropna(subset=["trip_count"]).collect()
    counts = defaultdict(int)
    for t in ordered:
        counts[t.replace(minute=t.minute // 15 * 15)] += 1
    step = dt.timedelta(minutes=15)
    assert {r["window_start"]: (r["trip_count"], r["lag_1"], r["lag_2"]) for r in rows} == {w: (n, counts.get(w - step), counts.get(w - 2 * step)) for w, n in dict(counts).items()}
    assert len(rows) == len(counts)


def test_running_maximum_over_ranges(spark):
    rows = spark.range(1000).select("id", F.pmod(F.xxhash64("id"), F.lit(10**6)).alias("v"))
    got = {r["id"]: r["top"] for r in with_running_max(rows, "v", ["id"], "top").collect()}
    values, top = [r["v"] for r in rows.orderBy("id").collect()], None
    for i, v in enumerate(values):
        assert got[i] == top
        top = v if top is None else max(top, v)


@pytest.mark.parametrize("folder", ["smallest", "odd"])
def test_late_and_counted_events_are_all_events(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    late = jobs.stream_late_events(spark, data_dir).count()
    counted = jobs.stream_zone_counts(spark, data_dir).agg(F.sum("trip_count")).first()[0]
    assert late + counted == jobs.decode_trip_messages(spark, data_dir).count() and late > 0


def test_archive_goes_on_and_keeps_first_publication(spark, tmp_path):
    """The same made-up events published again later add nothing."""
    folder = str(tmp_path / "in")
    batch = [(at(1, 1), *ZONE), (at(1, 2), *ZONE), (at(1, 1), *ZONE)]
    offset = write_batches(folder, [batch])
    first = distinct_events(archive_events(message_stream(spark, folder), str(tmp_path / "archive"))).collect()
    write_batches(folder, [batch], offset)
    archived = archive_events(message_stream(spark, folder), str(tmp_path / "archive"))
    assert archived.count() == 6 and set(distinct_events(archived).collect()) == set(first) and len(first) == 2


@pytest.fixture(scope="module")
def small():
    """The smallest tables that have rows to learn from."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def fitted(spark, small):
    rows = training.training_frame(tables.trips(spark, small)).cache()
    return rows, models.fit_families(rows, {"linear": {"regParam": 0.1}, "decision_tree": {"maxDepth": 4}})


def test_next_windows_are_forecast_before_their_trips(spark, fitted, tmp_path):
    """Counts at 01:00 (2), 01:15 (1) and 01:30 (3), all made up, give 01:30 and the still empty 01:45."""
    folder = str(tmp_path / "in")
    times = [at(1, 1), at(1, 2), at(1, 16), at(1, 31), at(1, 32), at(1, 33)]
    offset = write_batches(folder, [[(t, *ZONE) for t in times[:3]], [(t, *ZONE) for t in times[3:]]])
    stream = ZoneForecastStream(str(tmp_path / "state"), fitted[1]["linear"].model, ahead=True)
    stream.run_available(message_stream(spark, folder, max_files_per_trigger=1))
    issued = stream.read(spark, "issued").select("epoch_id", F.date_format("window_start", "HH:mm"), "lag_1", "lag_2").collect()
    assert sorted(map(tuple, issued)) == [(0, "01:30", 1.0, 2.0), (1, "01:45", 3.0, 1.0)] and offset == 6
    stream.finish(spark)
    coming = {f"{r['window_start']:%H:%M}": r for r in stream.next_forecasts(spark).collect()}
    assert {k: (r["lag_1"], r["lag_2"]) for k, r in coming.items()} == {"01:30": (1.0, 2.0), "01:45": (3.0, 1.0)}
    scored = stream.predictions(spark).collect()
    assert [(r["prediction"], r["window_end"]) for r in scored] == [(coming["01:30"]["prediction"], coming["01:30"]["window_end"])]


def test_running_totals_and_metrics_of_micro_batches(spark, fitted, tmp_path):
    """Made-up events: a total comes again only when a batch changes it; metrics count what was scored and skipped."""
    folder = str(tmp_path / "in")
    write_batches(folder, [[(at(0, 31), *ZONE), (at(0, 46), *ZONE)], [(at(0, 47), *ZONE), (at(1, 1), *ZONE), (at(1, 16), *ZONE)], [(at(9, 1), *ZONE)]])
    stream = ZoneForecastStream(str(tmp_path / "state"), fitted[1]["linear"].model)
    stream.run_available(message_stream(spark, folder, max_files_per_trigger=1))
    updates = [(r["epoch_id"], f"{r['window_start']:%H:%M}", r["trip_count"]) for r in stream.updates(spark).collect()]
    assert sorted(updates) == [(0, "00:30", 1), (0, "00:45", 1), (1, "00:45", 2), (1, "01:00", 1), (1, "01:15", 1), (2, "09:00", 1)]
    row = stream.metrics(spark).where("rows_scored > 0").first()
    errors = [r["abs_error"] for r in stream.predictions(spark).collect()]
    assert (row["epoch_id"], row["rows_scored"], row["skipped_before_start"], row["skipped_missing_lag"]) == (2, 2, 1, 1)
    assert row["mae"] == pytest.approx(sum(errors) / 2)


def test_reconciled_counts_have_all_statuses(spark):
    def side(rows):
        return spark.createDataFrame([(WEEK[0], z, 40.0, n) for z, n in rows], "window_start timestamp, zone_lon double, zone_lat double, trip_count bigint")

    got = demand.reconcile_counts(side([(1.0, 5), (2.0, 5), (3.0, 5)]), side([(2.0, 5), (3.0, 7), (4.0, 1)]))
    assert sorted(tuple(r)[1:2] + tuple(r)[3:] for r in got.collect()) == [(1.0, 5, 0, -5, "batch_only"), (2.0, 5, 5, 0, "equal"), (3.0, 5, 7, 2, "different"), (4.0, 0, 1, 1, "stream_only")]


@pytest.mark.parametrize("folder", ["smallest", "odd"])
def test_rejected_and_clean_trips_are_all_trips(spark, request, folder):
    raw = tables.raw_trips(spark, request.getfixturevalue(folder))
    other = raw.withColumnRenamed("Trip_Distance", "Trip_distance")
    rejected = cleaning.rejected_trips(other)
    assert rejected.count() + jobs.clean_trips(spark, request.getfixturevalue(folder)).count() == raw.count()
    assert rejected.columns == [*other.columns, "reasons"]


def test_squares_are_sums_of_their_four(spark, smallest):
    rows = geo.map_clusters(tables.trips(spark, smallest)).collect()
    counts = {(r["layer"], r["zoom"], r["x"], r["y"]): r["trip_count"] for r in rows}
    parents = defaultdict(int)
    for (layer, zoom, x, y), n in counts.items():
        parents[layer, zoom - 1, x // 2, y // 2] += n
    assert {k: n for k, n in parents.items() if k[1] >= 11} == {k: n for k, n in counts.items() if k[1] < 16}


def test_surge_errors_equal_those_of_each_model(fitted):
    rows, fits = fitted
    got = {(r["forecaster"], r["surge"]): r for r in training.surge_errors(rows, {k: f.model for k, f in fits.items()}).collect()}
    expected = defaultdict(list)
    for name, fit in fits.items():
        for r in fit.model.transform(rows).select("label", "lag_1", "prediction").collect():
            expected[name, r["label"] >= 3 * r["lag_1"]].append(r["prediction"] - r["label"])
    for r in rows.select("label", "lag_1").collect():
        expected["last_count", r["label"] >= 3 * r["lag_1"]].append(r["lag_1"] - r["label"])
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert (got[k]["row_count"], got[k]["mae"], got[k]["bias"]) == pytest.approx((len(e), sum(map(abs, e)) / len(e), sum(e) / len(e)))


def test_refit_model_is_saved_and_predicts_alike(spark, small, tmp_path):
    path = str(tmp_path / "refit")
    predicted = training.refit_best_model(spark, small, "decision_tree", path)
    model, metadata = models.load_model(path)
    assert metadata["best_model_name"] == "decision_tree"
    again = models.predictions(model, training.split_rows(spark, small).where("split = 'test'"))
    assert set(again.collect()) == set(predicted.collect()) and predicted.count() > 0


def test_forecasts_need_a_saved_model(spark, smallest, tmp_path):
    shutil.copytree(smallest, tmp_path / "copy")  # tables that nothing was trained on
    with pytest.raises(FileNotFoundError):
        training.saved_model(spark, str(tmp_path / "copy"))


def test_clean_events_table_is_replaced(spark, smallest, tmp_path):
    trips, table = tables.trips(spark, smallest), str(tmp_path / "events")
    first, n = replay.prepare_stream_events(spark, trips, table)
    second, m = replay.prepare_stream_events(spark, trips, table, end=dt.datetime(2009, 1, 28))
    assert 0 < m < n and second.count() == m and first.count() == n
    assert replay.read_events(spark, table).count() == m
