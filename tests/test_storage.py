"""Stored tables: upsert replay, stream restart, CSV round trip, ingest quarantine."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from panelframe.session import work_path
from panelframe.sources.panel import ingest_panel, rejected_rows
from panelframe.spec import DEFAULT_SPEC as S
from panelframe.streaming.latest import (MonthlyStore, apply_batch, fingerprint, latest_table,
                                         upsert_all, versions_of)
from panelframe.streaming.stream import stream_daily_rollup, stream_latest
from tests.test_operators import raw_rows


def _rows(spark):
    t = dt.datetime
    return raw_rows(spark, [
        dict(CountryCode="AAA", Date=20200101, ConfirmedCases=1, ingested_at=t(2020, 1, 2)),
        dict(CountryCode="AAA", Date=20200101, ConfirmedCases=1, ingested_at=t(2020, 1, 2)),
        dict(CountryCode="AAA", Date=20200101, ConfirmedCases=2, ingested_at=t(2021, 3, 5)),
        dict(CountryCode="AAA", RegionCode="AAA_1", Date=20200101, ConfirmedCases=4,
             ingested_at=t(2020, 1, 2)),
        dict(CountryCode="BBB", Date=20210201, ConfirmedCases=9, ingested_at=t(2021, 2, 2)),
    ])


def _latest(df):
    return sorted(((r.CountryCode, r.RegionCode, r.Date, r.ConfirmedCases, r.version_count)
                   for r in df.collect()), key=lambda t: (t[0], t[1] or "", t[2]))


EXPECTED = [("AAA", None, 20200101, 2, 2), ("AAA", "AAA_1", 20200101, 4, 1),
            ("BBB", None, 20210201, 9, 1)]  # already in key order


def test_upsert_is_idempotent(spark):
    raw = _rows(spark)
    root = work_path(spark, "test-upsert", uuid.uuid4().hex)
    assert _latest(upsert_all(spark, raw, root)) == EXPECTED
    # Replaying every batch, and forcing one batch again under a new id, changes nothing.
    assert _latest(upsert_all(spark, raw, root)) == EXPECTED
    store = MonthlyStore(spark, root)
    apply_batch(store, "again", versions_of(raw))
    assert _latest(latest_table(store)) == EXPECTED


def test_batches_add_to_a_month_until_it_is_merged_whole(spark, monkeypatch):
    monkeypatch.setattr("panelframe.streaming.latest.MOST_FOLDERS", 3)
    store = MonthlyStore(spark, work_path(spark, "test-grow", uuid.uuid4().hex))
    for i in range(5):
        rows = [dict(CountryCode=code, Date=20210301, ConfirmedCases=i, ingested_at=dt.datetime(2021, 3, 2 + i))
                for code in ("AAA", f"BB{'ABCDE'[i]}")]
        apply_batch(store, f"{i}", versions_of(raw_rows(spark, rows)))
        # A batch writes its own two rows only, unless the month had three folders.
        assert spark.read.parquet(f"{store.root}/data/seq={i + 1:06d}").count() == (5 if i == 3 else 2)
        assert _latest(latest_table(store)) == [("AAA", None, 20210301, i, i + 1)] + [
            (f"BB{'ABCDE'[k]}", None, 20210301, k, 1) for k in range(i + 1)]
    assert store.folders() == {202103: [4, 5]}


def test_upsert_merges_a_load_month_that_grew(spark):
    t = dt.datetime
    march = [dict(CountryCode="AAA", Date=20210301, ConfirmedCases=1, ingested_at=t(2021, 3, 2))]
    later = [dict(CountryCode="AAA", Date=20210301, ConfirmedCases=5, ingested_at=t(2021, 3, 20)),
             dict(CountryCode="BBB", Date=20210302, ConfirmedCases=7, ingested_at=t(2021, 3, 21))]
    root = work_path(spark, "test-grow", uuid.uuid4().hex)
    assert _latest(upsert_all(spark, raw_rows(spark, march), root)) == [("AAA", None, 20210301, 1, 1)]
    grown = _latest(upsert_all(spark, raw_rows(spark, march + later), root))
    assert grown == [("AAA", None, 20210301, 5, 2), ("BBB", None, 20210302, 7, 1)]
    once = work_path(spark, "test-grow", uuid.uuid4().hex)
    assert grown == _latest(upsert_all(spark, raw_rows(spark, march + later), once))


def test_unreadable_log_is_an_error(spark, tmp_path):
    store = MonthlyStore(spark, str(tmp_path))
    assert store.log() == []
    (tmp_path / "_applied").mkdir()
    (tmp_path / "_applied" / "part-0.json.gz").write_bytes(b"made up, not a gzip file")
    with pytest.raises(Exception):
        MonthlyStore(spark, str(tmp_path)).log()


def test_stream_restart_gives_same_result(spark, tmp_path):
    folder = tmp_path / "feed"
    _rows(spark).write.parquet(str(folder))
    root = work_path(spark, "test-stream", uuid.uuid4().hex)
    first = _latest(stream_latest(spark, str(folder), root))
    assert first == EXPECTED
    assert _latest(stream_latest(spark, str(folder), root)) == EXPECTED
    daily = {r.Date: (r.cases, r.jurisdictions) for r in
             stream_daily_rollup(spark, str(folder), root + "-daily").collect()}
    assert daily == {20200101: (6, 2), 20210201: (9, 1)}


def test_ingest_quarantines_bad_rows(spark, tmp_path):
    raw = raw_rows(spark, [
        dict(CountryCode="AAA", Date=20200101, C1M_School_closing=3),
        dict(CountryCode="AAA", Date=20200230),
        dict(CountryCode="aaa", Date=20200101),
        dict(CountryCode="AAA\n", Date=202001019),
        dict(CountryCode="AAA", Date=20200102, C1M_School_closing=4, C1M_Flag=2),
        dict(CountryCode="AAA", Date=20200103, PopulationVaccinated=float("nan")),
    ])
    valid, rejected = ingest_panel(raw, str(tmp_path / "ingest"))
    ok, bad = spark.read.parquet(valid), spark.read.parquet(rejected)
    assert ok.count() == 2 and bad.count() == 4
    assert bad.drop("reason").schema.simpleString() == raw.schema.simpleString()
    assert ok.where(F.col("PopulationVaccinated").isNotNull()).count() == 0
    reasons = {r.Date: r.reason for r in bad.collect()}
    assert reasons[20200230] == "bad_date"
    assert reasons[202001019] == "bad_country_code;bad_date"
    faults = {r.Date: r.reasons for r in rejected_rows(raw).collect()}
    assert faults[202001019] == ["CountryCode", "Date"] and faults[20200102] == ["C1M_School_closing", "C1M_Flag"]
    assert "level_out_of_range:C1M" in reasons[20200102] and "bad_flag:C1M_Flag" in reasons[20200102]
    assert ok.schema[S.date].dataType.simpleString() == "date"


def test_fingerprint_tells_apart_rows_that_differ_in_where_a_null_sits(spark):
    df = spark.createDataFrame([(2, None, 0), (2, 0, None), (2, None, 0)], "a int, b int, c int")
    hashes = [r.h for r in df.select(fingerprint(df).alias("h")).collect()]
    assert hashes[0] == hashes[2]
    assert hashes[0] != hashes[1]


def test_stream_location_of_a_folder_and_of_a_single_file(spark, tmp_path):
    from panelframe.streaming.stream import stream_location
    folder = str(tmp_path / "table.parquet")
    spark.range(3).coalesce(1).write.parquet(folder)
    assert stream_location(spark, folder) == (folder, None)
    part = next(p for p in (tmp_path / "table.parquet").iterdir() if p.name.endswith(".parquet"))
    assert stream_location(spark, str(part)) == (folder, part.name)
