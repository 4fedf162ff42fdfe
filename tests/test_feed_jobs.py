"""Cleaning, CSV round trip, upsert merge and streaming jobs on small built feeds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from launchlens.operators.latest import latest_per_key
from launchlens.operators.merge import clean_from_table, upsert_latest
from launchlens.operators.validate import build_clean_from_latest, with_reject_reason
from launchlens.sources.csv import read_csv, read_delivered_csv, unreadable_records, write_csv
from launchlens.sources.feeds import CLEAN_LAUNCH_SCHEMA, RAW_LAUNCH_SCHEMA
from launchlens.streaming.hourly import HourlyIngestJob
from launchlens.streaming.latest import LatestStreamJob, read_feed_stream

T0 = dt.datetime(2022, 1, 1, 10, 0, 0, 123456)


def _row(gid, ts, release="2021-03-04", price=9.99, tags="Co-op|PvP", title="A title", reviews=10,
         ratio=0.7, refund=0.1, peak=100, playtime=1.5, wishlists=1000):
    return (gid, title, 1, "Puzzle", release, price, price == 0, False, 0, tags, wishlists, False, None, 50.0,
            reviews, ratio, peak, refund, playtime, ts)


def _feed_rows():
    # Made-up launch revisions: copies, late revisions, invalid rows and awkward text.
    return [
        _row("G1", T0),
        _row("G1", T0),                                         # exact copy
        _row("G1", T0 + dt.timedelta(days=3), reviews=20),      # newer revision wins
        _row("G2", T0, release="2021/07/14"),                   # bad date
        _row("G3", T0, price=-1.0),                             # bad price
        _row("G4", T0, ratio=1.2),                              # ratio out of range
        _row("G5", T0, reviews=-3),                             # negative count
        _row("G6", T0, release=" 2021-01-01"),                  # padded date
        _row("G7", T0, release="2021-02-30"),                   # impossible day
        _row("G8", T0, title=' "Quoted", with comma  ', tags=" a |a|| b "),
        _row("G9", T0, title="Ñandú 東京 " + "x" * 600, tags=None, price=0.0),
        _row("G10", T0, title="", tags=""),
        _row("G11", T0 + dt.timedelta(days=1), price=None),     # newest revision invalid
        _row("G11", T0, price=5.0),                             # older valid revision
        _row("G12", T0, reviews=None, ratio=None),              # missing outcomes stay valid
    ]


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame(_feed_rows(), RAW_LAUNCH_SCHEMA)


def test_validation_reasons_and_clean_rows(feed):
    checked = with_reject_reason(latest_per_key(feed, "game_id", "ingested_at"))
    reasons = {r["game_id"]: r["reason"] for r in checked.collect()}
    assert reasons["G1"] is None and reasons["G12"] is None and reasons["G8"] is None
    assert reasons["G2"] == reasons["G6"] == reasons["G7"] == "bad_release_date"
    assert (reasons["G3"], reasons["G4"], reasons["G5"], reasons["G11"]) == \
        ("bad_price", "ratio_out_of_range", "negative_count", "bad_price")
    clean = {r["game_id"]: r for r in build_clean_from_latest(checked).collect()}
    assert set(clean) == {"G1", "G8", "G9", "G10", "G12"}
    assert clean["G1"]["reviews_24h"] == 20
    assert clean["G8"]["tags"] == ["a", "b"] and clean["G9"]["tags"] == [] and clean["G10"]["tags"] == []
    assert clean["G1"]["release_date"] == dt.date(2021, 3, 4)


def test_csv_round_trip_loses_nothing(spark, feed):
    clean = build_clean_from_latest(with_reject_reason(latest_per_key(feed, "game_id", "ingested_at")))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    write_csv(clean, path)
    write_csv(clean, path)  # overwriting gives the same folder content
    back = read_csv(spark, path, CLEAN_LAUNCH_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, clean.collect()))


def test_upsert_merge_equals_full_build_and_is_idempotent(spark, feed):
    work = tempfile.mkdtemp(prefix="merge-test-")
    table = os.path.join(work, "latest")
    old = feed.where(F.col("ingested_at") <= F.lit(T0))
    new = feed.where(F.col("ingested_at") > F.lit(T0))
    upsert_latest(spark, table, old, os.path.join(work, "s0"), n_buckets=4)
    upsert_latest(spark, table, new, os.path.join(work, "s1"), n_buckets=4)
    first = sorted(map(tuple, clean_from_table(spark, table).collect()))
    upsert_latest(spark, table, new, os.path.join(work, "s2"), n_buckets=4)
    second = sorted(map(tuple, clean_from_table(spark, table).collect()))
    full = sorted(map(tuple, build_clean_from_latest(
        with_reject_reason(latest_per_key(feed, "game_id", "ingested_at"))).collect()))
    assert first == full == second


def test_merging_a_batch_again_writes_no_bucket(spark, feed):
    work = tempfile.mkdtemp(prefix="merge-test-")
    table = os.path.join(work, "latest")
    files = lambda: {name for _, _, names in os.walk(table) for name in names if name.endswith(".parquet")}
    upsert_latest(spark, table, feed, os.path.join(work, "s0"), n_buckets=4)
    before = files()
    upsert_latest(spark, table, feed.where("game_id < 'G5'"), os.path.join(work, "s1"), n_buckets=4)
    assert before and files() == before
    newer = feed.where("game_id = 'G9'").withColumn("ingested_at", F.lit(T0 + dt.timedelta(days=9)))
    upsert_latest(spark, table, newer, os.path.join(work, "s2"), n_buckets=4)
    assert len(before - files()) == 1


def test_latest_revisions_are_sorted_once(feed):
    plan = latest_per_key(feed.repartition("game_id"), "game_id", "ingested_at")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def _write_batches(spark, rows_batches, folder):
    for i, rows in enumerate(rows_batches):
        spark.createDataFrame(rows, RAW_LAUNCH_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))
    return folder


def test_stream_latest_is_order_free_and_survives_restart(spark, feed):
    rows = _feed_rows()
    expected = sorted(map(tuple, build_clean_from_latest(
        with_reject_reason(latest_per_key(feed, "game_id", "ingested_at"))).collect()))
    expected_daily = sorted((r[4], 1) for r in expected)
    # Newest revisions first, older ones and copies later, in two runs of the stream.
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-test-")
    late_first = sorted(rows, key=lambda r: r[-1], reverse=True)
    _write_batches(spark, [late_first[:5], late_first[5:9]], os.path.join(landing, "a"))
    job = LatestStreamJob(spark, root)
    job.run_available(read_feed_stream(spark, os.path.join(landing, "a", "*"), "*.parquet",
                                       max_files_per_trigger=1))
    _write_batches(spark, [late_first[9:]], os.path.join(landing, "b"))
    job2 = LatestStreamJob(spark, root)
    job2.run_available(read_feed_stream(spark, os.path.join(landing, "*", "*"), "*.parquet",
                                        max_files_per_trigger=1))
    got = sorted(map(tuple, job2.clean().collect()))
    assert got == expected
    daily = sorted((r["release_date"], r["n_games"]) for r in job2.daily_counts().collect())
    counts = {}
    for d, _ in expected_daily:
        counts[d] = counts.get(d, 0) + 1
    assert daily == sorted(counts.items())
    quarantined = {r["game_id"] for r in job2.quarantine().collect()}
    assert "G11" in quarantined and "G1" not in quarantined


def test_hourly_ingest_counts_every_row_once(spark, feed):
    landing = tempfile.mkdtemp(prefix="landing-")
    rows = _feed_rows()
    _write_batches(spark, [rows[:7], rows[7:]], landing)
    job = HourlyIngestJob(spark, tempfile.mkdtemp(prefix="hourly-test-"))
    job.run_available(read_feed_stream(spark, os.path.join(landing, "*"), "*.parquet", max_files_per_trigger=1))
    job.run_available(read_feed_stream(spark, os.path.join(landing, "*"), "*.parquet", max_files_per_trigger=1))
    got = {r["hour_start"]: (r["n_rows"], r["n_games"]) for r in job.hourly().collect()}
    want = {}
    for r in rows:
        h = r[-1].replace(minute=0, second=0, microsecond=0)
        n, games = want.get(h, (0, set()))
        want[h] = (n + 1, games | {r[0]})
    assert got == {h: (n, len(g)) for h, (n, g) in want.items()}


# Made-up delivery with records that no reader can type.
_DELIVERY = '''name,n,price,ok,day
A,3,1.5,True,2021-01-02
B,3.7,2.5,false,2021-01-03
"C, ""x""",4.0,abc,TRUE,2021-01-04
D,5
E,6,1,true,2021-01-05,9
F,,"",,
G,1.2E7,3,true,2021-02-30
"H
I",9007199254740993,3,true,2021-02-03
'''


def test_delivered_csv_keeps_unreadable_records_apart(spark, tmp_path):
    path = str(tmp_path / "delivery.csv")
    with open(path, "w") as out:
        out.write(_DELIVERY)
    schema = "day date, n long, name string, price double"
    schema = spark.createDataFrame([], schema).schema
    rows = {r["name"]: r for r in read_delivered_csv(spark, path, schema).collect()}
    assert set(rows) == {"A", "F", "H\nI"}
    assert rows["H\nI"]["n"] == 9007199254740993 and rows["A"]["day"] == dt.date(2021, 1, 2)
    assert list(rows["F"]) == [None, None, "F", None]
    assert read_delivered_csv(spark, path, schema).select("name").count() == 3
    bad = {r["record"].split(",")[0]: (r["record"], r["problems"]) for r in unreadable_records(spark, path, schema).collect()}
    assert {k: v[1] for k, v in bad.items()} == {
        "B": ["n"], '"C': ["price"], "D": ["number of fields"], "E": ["number of fields"], "G": ["day"]}
    assert bad['"C'][0] == '"C, ""x""",4.0,abc,TRUE,2021-01-04' and bad["D"][0] == "D,5"
    with pytest.raises(ValueError, match="no column size"):
        read_delivered_csv(spark, path, spark.createDataFrame([], "name string, size long").schema)


def test_delivered_csv_without_a_schema(spark, tmp_path):
    path = str(tmp_path / "delivery.csv")
    with open(path, "w") as out:
        out.write("id,share,flag,title\n1,0.5,True,7\n2,,false,x\n3,3,,\n")
    found = read_delivered_csv(spark, path)
    assert [kind for _, kind in found.dtypes] == ["int", "double", "boolean", "string"]
    assert [tuple(r) for r in found.orderBy("id").collect()] == [
        (1, 0.5, True, "7"), (2, None, False, "x"), (3, 3.0, None, None)]
    assert unreadable_records(spark, path).isEmpty()
