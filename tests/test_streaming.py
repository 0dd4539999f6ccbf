"""Streaming jobs: any split into micro-batches, restarts and replayed batches.

The ad log is written as several files to a fresh folder; the stream reads
one file per micro-batch, so batches split the log in arbitrary places.
"""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from shopbeat.operators import ads
from shopbeat.sources.ad_topic import read_ad_stream
from shopbeat.sources.tables import read_table
from shopbeat.streaming import copies, jobs, runs
from shopbeat.streaming.sinks import renew_days, write_batch

from .conftest import data_dir, spark_rows
from .helpers import ad_log, click_lines


def split_log(spark, log, pieces):
    """Write ``log`` as ``pieces`` Parquet files, each its own folder, and return their paths."""
    base = tempfile.mkdtemp(prefix="adlog-")
    with_bucket = log.withColumn("_piece", F.abs(F.xxhash64("topic_part", "log_offset", "line")) % pieces)
    paths = []
    for i in range(pieces):
        path = f"{base}/piece{i}"
        with_bucket.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stream_from(spark, folder):
    return read_ad_stream(spark, folder, maxFilesPerTrigger=1, recursiveFileLookup="true")


def copy_into(spark, path, folder, name):
    spark.read.parquet(path).coalesce(1).write.parquet(f"{folder}/{name}")


@pytest.fixture(scope="module")
def log(spark):
    return read_table(spark, data_dir("sf0.001"), "ads_log").cache()


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_counters_and_blacklist_equal_batch_for_any_split(spark, log):
    source = tempfile.mkdtemp(prefix="source-")
    for i, path in enumerate(split_log(spark, log, 4)):
        copy_into(spark, path, source, f"f{i}")
    folder = tempfile.mkdtemp(prefix="job-")
    _drain(jobs.run_blacklist(stream_from(spark, source), folder, threshold=2, trigger=jobs.DRAIN))
    expected_counts = ads.daily_user_ad_clicks(ads.ad_records(log))
    assert spark_rows(jobs.read_daily_counters(spark, folder)) == spark_rows(expected_counts)
    expected_list = ads.blacklist(expected_counts, 2)
    assert spark_rows(jobs.read_blacklist(spark, folder)) == spark_rows(expected_list)


def test_restart_from_checkpoint_neither_loses_nor_double_counts(spark, log):
    pieces = split_log(spark, log, 4)
    source = tempfile.mkdtemp(prefix="source-")
    folder = tempfile.mkdtemp(prefix="job-")
    copy_into(spark, pieces[0], source, "f0")
    copy_into(spark, pieces[1], source, "f1")
    _drain(jobs.run_city_clicks(stream_from(spark, source), folder, trigger=jobs.DRAIN))
    # the job stops; more of the topic arrives; the job restarts on the same checkpoint
    copy_into(spark, pieces[2], source, "f2")
    copy_into(spark, pieces[3], source, "f3")
    _drain(jobs.run_city_clicks(stream_from(spark, source), folder, trigger=jobs.DRAIN))
    expected = ads.daily_city_ad_clicks(ads.ad_records(log))
    assert spark_rows(jobs.read_city_counters(spark, folder)) == spark_rows(expected)


def test_blacklist_survives_restart_and_replayed_batch(spark):
    source = tempfile.mkdtemp(prefix="source-")
    folder = tempfile.mkdtemp(prefix="job-")
    ad_log(spark, *click_lines(60, user=7, ad=3)).coalesce(1).write.parquet(f"{source}/a")
    _drain(jobs.run_blacklist(stream_from(spark, source), folder, trigger=jobs.DRAIN))
    assert jobs.read_blacklist(spark, folder).count() == 0
    ad_log(spark, *click_lines(41, user=7, ad=3, millis=1575158500000), start_offset=60).coalesce(1) \
        .write.parquet(f"{source}/b")
    _drain(jobs.run_blacklist(stream_from(spark, source), folder, trigger=jobs.DRAIN))
    counters = jobs.read_daily_counters(spark, folder).collect()
    assert [r["click_count"] for r in counters] == [101]
    assert [r["user_id"] for r in jobs.read_blacklist(spark, folder).collect()] == [7]

    # replay the last batch's sink writes: both tables stay as they are
    from shopbeat.streaming.sinks import read_batches

    last = read_batches(spark, f"{folder}/counters", jobs.DAILY_COUNTS).agg(F.max("batch_id")).collect()[0][0]
    batch = spark.createDataFrame(jobs.read_daily_counters(spark, folder).collect(), jobs.DAILY_COUNTS)
    write_batch(batch, f"{folder}/counters", last)
    jobs.blacklist_updater(f"{folder}/blacklist", 100)(batch, last)
    assert [r["click_count"] for r in jobs.read_daily_counters(spark, folder).collect()] == [101]
    assert [r["user_id"] for r in jobs.read_blacklist(spark, folder).collect()] == [7]


def test_earlier_day_arriving_last_counts_under_its_day(spark):
    source = tempfile.mkdtemp(prefix="source-")
    folder = tempfile.mkdtemp(prefix="job-")
    later = 1575158400000 + 3 * 86_400_000
    ad_log(spark, *click_lines(2, user=1, ad=1, millis=later)).coalesce(1).write.parquet(f"{source}/a")
    ad_log(spark, *click_lines(1, user=1, ad=1), start_offset=2).coalesce(1).write.parquet(f"{source}/b")
    _drain(jobs.run_daily_clicks(stream_from(spark, source), folder, trigger=jobs.DRAIN))
    got = sorted((str(r["date"]), r["click_count"]) for r in jobs.read_daily_counters(spark, folder).collect())
    assert got == [("2019-12-01", 1), ("2019-12-04", 2)]


def test_published_ranking_equals_batch_ranking(spark, log):
    source = tempfile.mkdtemp(prefix="source-")
    for i, path in enumerate(split_log(spark, log, 3)):
        copy_into(spark, path, source, f"f{i}")
    folder = tempfile.mkdtemp(prefix="job-")
    _drain(jobs.run_area_top_ads(stream_from(spark, source), folder, trigger=jobs.DRAIN))
    expected = ads.area_top_ads(ads.ad_records(log), 3)
    assert spark_rows(jobs.read_area_ranking(spark, folder)) == spark_rows(expected)


def test_record_streams_are_exactly_once_across_restarts(spark, log):
    pieces = split_log(spark, log, 2)
    source = tempfile.mkdtemp(prefix="source-")
    archive, dedupe, quarantine = (tempfile.mkdtemp(prefix=p) for p in ("archive-", "dedupe-", "quarantine-"))
    for i, piece in enumerate(pieces):
        copy_into(spark, piece, source, f"f{i}")
        _drain(jobs.run_archive(stream_from(spark, source), archive, trigger=jobs.DRAIN))
        _drain(jobs.run_dedupe(stream_from(spark, source), dedupe, trigger=jobs.DRAIN))
        _drain(jobs.run_quarantine(stream_from(spark, source), quarantine, trigger=jobs.DRAIN))
    clicks = ads.ad_clicks(log).select("topic_part", "log_offset", "event_time", "area", "city", "user_id", "ad_id")
    assert spark_rows(jobs.read_files(spark, archive)) == spark_rows(clicks)
    got = jobs.read_files(spark, dedupe).select("line", "topic_part", "log_offset", "received_at")
    assert spark_rows(got) == spark_rows(ads.dedupe_ad_log(log))
    assert jobs.read_files(spark, quarantine).count() == ads.bad_ad_records(log).count()


def test_sliding_windows_match_batch_and_drop_clicks_behind_the_watermark(spark):
    source = tempfile.mkdtemp(prefix="source-")
    folder = tempfile.mkdtemp(prefix="job-")
    base = 1575158400000
    first = click_lines(3, user=1, ad=5, millis=base) + click_lines(2, user=2, ad=6, millis=base + 25 * 60_000)
    ad_log(spark, *first).coalesce(1).write.parquet(f"{source}/a")
    # clicks a day later move the watermark; one more click for the first hour then arrives late.
    # With two stateful steps (de-duplication, then counting) the late-row cut-off lags one batch.
    later = click_lines(1, user=3, ad=5, millis=base + 86_400_000)
    ad_log(spark, *later, start_offset=10).coalesce(1).write.parquet(f"{source}/b")
    filler = click_lines(1, user=5, ad=7, millis=base + 86_400_000 + 60_000)
    ad_log(spark, *filler, start_offset=15).coalesce(1).write.parquet(f"{source}/c")
    ad_log(spark, *click_lines(1, user=4, ad=5, millis=base), start_offset=20).coalesce(1).write.parquet(f"{source}/d")
    _drain(jobs.run_sliding_clicks(stream_from(spark, source), folder, watermark="1 hour", trigger=jobs.DRAIN))
    got = jobs.read_sliding_counters(spark, folder)
    on_time = ad_log(spark, *first, *later, *filler)
    expected = ads.ad_clicks_sliding(ads.ad_records(on_time))
    assert spark_rows(got) == spark_rows(expected)
    assert got.columns == ["window_start", "window_end", "ad_id", "click_count"]


def test_watermarked_daily_counters_equal_batch_for_in_order_clicks(spark, log):
    source = tempfile.mkdtemp(prefix="source-")
    ordered = ads.ad_records(log).orderBy("event_millis")
    folder = tempfile.mkdtemp(prefix="job-")
    log.coalesce(1).write.parquet(f"{source}/all")
    _drain(jobs.run_blacklist(stream_from(spark, source), folder, threshold=2, trigger=jobs.DRAIN,
                              watermark="3 days", dedupe_horizon="3 days"))
    expected = ads.daily_user_ad_clicks(ordered)
    assert spark_rows(jobs.read_daily_counters(spark, folder)) == spark_rows(expected)


def test_compaction_keeps_every_read_and_later_batches_build_on_it(spark, log):
    from shopbeat.streaming.sinks import read_batches, snapshots_path

    pieces = split_log(spark, log, 3)
    source = tempfile.mkdtemp(prefix="source-")
    folder = tempfile.mkdtemp(prefix="job-")
    copy_into(spark, pieces[0], source, "f0")
    copy_into(spark, pieces[1], source, "f1")
    _drain(jobs.run_blacklist(stream_from(spark, source), folder, threshold=2, trigger=jobs.DRAIN))
    before = (spark_rows(jobs.read_daily_counters(spark, folder)), spark_rows(jobs.read_blacklist(spark, folder)))
    last = read_batches(spark, f"{folder}/counters", jobs.DAILY_COUNTS).agg(F.max("batch_id")).first()[0]
    jobs.compact_blacklist_job(spark, folder, last)
    jobs.compact_blacklist_job(spark, folder, last)  # a second compaction of the same batch changes nothing
    assert spark.read.parquet(snapshots_path(f"{folder}/counters")).count() == len(before[0])
    after = (spark_rows(jobs.read_daily_counters(spark, folder)), spark_rows(jobs.read_blacklist(spark, folder)))
    assert after == before
    copy_into(spark, pieces[2], source, "f2")
    _drain(jobs.run_blacklist(stream_from(spark, source), folder, threshold=2, trigger=jobs.DRAIN))
    expected = ads.daily_user_ad_clicks(ads.ad_records(log))
    assert spark_rows(jobs.read_daily_counters(spark, folder)) == spark_rows(expected)
    assert spark_rows(jobs.read_blacklist(spark, folder)) == spark_rows(ads.blacklist(expected, 2))


def test_bounded_dedupe_drops_copies_that_arrive_within_the_horizon(spark, log):
    source = tempfile.mkdtemp(prefix="source-")
    folder = tempfile.mkdtemp(prefix="job-")
    # every record delivered again in a later micro-batch
    log.coalesce(1).write.parquet(f"{source}/a")
    log.coalesce(1).write.parquet(f"{source}/b")
    _drain(jobs.run_daily_clicks(stream_from(spark, source), folder, trigger=jobs.DRAIN, dedupe_horizon="30 days"))
    expected = ads.daily_user_ad_clicks(ads.ad_records(log))
    assert spark_rows(jobs.read_daily_counters(spark, folder)) == spark_rows(expected)


def test_copies_are_found_after_restarts_with_one_bit_of_state_per_record(spark, monkeypatch):
    monkeypatch.setattr(copies, "BLOCK", 64)  # so that records fall into several bitmaps
    source, folder = (tempfile.mkdtemp(prefix=p) for p in ("source-", "job-"))
    far = datetime(9999, 12, 31, tzinfo=timezone.utc)
    for nth, (start, n) in enumerate([(0, 150), (100, 100), (0, 200), (190, 20)]):
        rows = ad_log(spark, *(f"line {i}" for i in range(start, start + n)), start_offset=start)
        rows = rows.withColumn("received_at", F.lit(far))
        rows.unionByName(rows.limit(9)).coalesce(1).write.parquet(f"{source}/{nth}")
        _drain(jobs.run_dedupe(stream_from(spark, source), folder, trigger=jobs.DRAIN))
    found = jobs.read_files(spark, folder)
    assert sorted(r["log_offset"] for r in found.select("log_offset").collect()) == list(range(210))
    assert found.where(F.col("line") != F.concat(F.lit("line "), "log_offset")).isEmpty()
    assert found.select("received_at").distinct().where(F.col("received_at") == F.lit(far)).count() == 1


def test_new_streams_keep_state_in_rocksdb_and_the_callers_settings(spark):
    source, folder = (tempfile.mkdtemp(prefix=p) for p in ("source-", "job-"))
    ad_log(spark, *click_lines(3, user=1, ad=1)).coalesce(1).write.parquet(f"{source}/a")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7654321")
    try:
        session = runs.stream_session(spark, 3)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "7654321"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    _drain(jobs.run_daily_clicks(stream_from(session, source), folder, trigger=jobs.DRAIN))
    started = spark.read.text(f"{folder}/checkpoint/offsets/0").where("value like '%RocksDBStateStoreProvider%'")
    assert started.count() == 1
    spark.conf.set(runs.STATE_STORE, runs.ROCKSDB.replace("RocksDB", "HDFSBacked"))
    try:
        assert "HDFSBacked" in runs.stream_session(spark).conf.get(runs.STATE_STORE)
    finally:
        spark.conf.unset(runs.STATE_STORE)


def test_ranking_reads_two_slots_of_a_day_at_most_and_survives_a_replay(spark):
    folder = tempfile.mkdtemp(prefix="days-")
    keys, days = ["date", "area", "ad_id"], [date(2019, 12, 1), date(2019, 12, 2)]

    def batch(*rows):
        return spark.createDataFrame([(days[d], "North", ad, n) for d, ad, n in rows], jobs.AREA_COUNTS)

    expected = {}
    for nth in range(7):
        rows = [(nth % 2, 1, nth + 1), (0, nth, 5)]
        expected |= {(days[d], ad): n for d, ad, n in rows}
        for _ in range(2):  # a batch may run again
            renewed = renew_days(batch(*dict.fromkeys(rows)), f"{folder}/totals", nth, jobs.AREA_COUNTS, keys)
            touched = {days[0], days[nth % 2]}
            assert {(r[0], r[2]): r[3] for r in renewed.collect()} == {k: n for k, n in expected.items() if k[0] in touched}
    assert {(r[0], r[2]): r[3] for r in jobs.read_area_totals(spark, folder).collect()} == expected
    slots = {tuple(part for part in name.split("/") if "=" in part)
             for name in spark.read.parquet(f"{folder}/totals").inputFiles()}
    assert len(slots) == 4


def test_ranking_takes_click_times_of_any_year(spark):
    source, folder = (tempfile.mkdtemp(prefix=p) for p in ("source-", "job-"))
    far = 250_000_000_000_000  # in the year 9892
    for nth, millis in enumerate((far, 400_000_000_000_000, far)):
        ad_log(spark, *click_lines(2, user=1, ad=1, millis=millis), start_offset=2 * nth).coalesce(1).write.parquet(f"{source}/{nth}")
        _drain(jobs.run_area_top_ads(stream_from(spark, source), folder, trigger=jobs.DRAIN))
    found = jobs.read_area_ranking(spark, folder).select(F.unix_date("date"), "click_count")
    assert sorted(tuple(r) for r in found.collect()) == [(far // 86_400_000, 4), (400_000_000_000_000 // 86_400_000, 2)]


def test_windows_of_whole_slides_equal_counting_in_every_window(spark, log):
    records = ads.ad_records(log, "event_time", "ad_id")
    for size, slide in (("1 hour", "10 minutes"), ("45 minutes", "10 minutes")):
        direct = records.groupBy(F.window("event_time", size, slide), "ad_id").count()
        expected = direct.select("window.start", "window.end", "ad_id", "count")
        assert spark_rows(ads.ad_clicks_sliding(records, size, slide)) == spark_rows(expected)


def test_windows_before_1970_and_at_the_ends_of_time(spark):
    lines = [line for millis in (-1, 0, -9_223_372_036_854_775, 9_223_372_036_854_775)
             for line in click_lines(1, user=1, ad=1, millis=millis)]
    found = ads.ad_clicks_sliding(ads.ad_records(ad_log(spark, *lines)), "20 minutes", "10 minutes")
    near = found.select(F.unix_millis("window_start").alias("at"), "click_count").where("abs(at) < 1e9").collect()
    assert sorted(tuple(r) for r in near) == [(-1_200_000, 1), (-600_000, 2), (0, 1)]


@pytest.mark.parametrize("name", [
    "stream_ad_blacklist",
    "stream_ad_clicks_sliding",
    "stream_area_top_ads",
    "stream_daily_city_ad_clicks",
    "stream_daily_clicks",
    "stream_state_sink",
])
def test_a_log_of_several_files_streams_like_one_file(spark, log, tmp_path, name):
    log.repartition(3).write.parquet(f"{tmp_path}/ads_log.parquet")
    found = spark_rows(getattr(runs, name)(spark, str(tmp_path)))
    assert found == spark_rows(getattr(runs, name)(spark, data_dir("sf0.001")))
