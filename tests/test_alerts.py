"""Streamed alerts equal those found by looking at every state of the panel."""

import datetime as dt
import os
import random

import pandas as pd

from panelframe.streaming.alerts import _take_up, surge_alerts
from tests.test_operators import raw_rows

START = dt.date(2021, 1, 1)


def invented_loads():
    """Made-up counts with jumps, corrections, nulls, repeats and many loads at one instant, in load order."""
    rng, rows = random.Random(2), []
    for code, region in (("AAA", None), ("AAA", "x"), ("BBB", None)):
        cases = 0
        for n in range(45):
            cases += rng.choice((1, 2, 4)) * 2 ** (n // 9)
            for late in rng.sample((0, 0, 3, 9), 2):
                rows.append(dict(CountryCode=code, RegionCode=region, Date=int(f"{START + dt.timedelta(n):%Y%m%d}"),
                                 ConfirmedCases=rng.choice((*[cases] * 9, cases + 9 * late, cases - 30, None)), ConfirmedDeaths=rng.choice((None, 1)),
                                 ingested_at=dt.datetime(2021, 1, 1) + dt.timedelta((n + late) // 4, microseconds=7)))
    return sorted(rows, key=lambda r: r["ingested_at"])


def by_every_state(rows):
    out = {}
    rank = lambda r: (r["ingested_at"], *((r[c] is not None, r[c] or 0) for c in ("ConfirmedCases", "ConfirmedDeaths")))
    for instant in sorted({r["ingested_at"] for r in rows}):
        known = {}
        for r in sorted((r for r in rows if r["ingested_at"] <= instant), key=rank):
            known[r["CountryCode"], r["RegionCode"], dt.datetime.strptime(str(r["Date"]), "%Y%m%d").date()] = r["ConfirmedCases"]
        week = lambda key, ago: [known.get((*key[:2], key[2] - dt.timedelta(ago + 7 * i))) for i in (0, 1)]
        surges = set()
        for key in known:
            (a, b), (_, c) = week(key, 0), week(key, 7)
            if None not in (a, b, c) and b - c >= 10 and a - b >= 2 * (b - c):
                surges.add(key)
                out.setdefault(key, (instant, a - b, b - c))
    return {(*key, *alert, key in surges) for key, alert in out.items()}


def test_alerts(spark, tmp_path):
    rows = invented_loads()
    want = by_every_state(rows)
    assert {row[-1] for row in want} == {True, False}
    raw_rows(spark, rows).coalesce(1).write.parquet(str(tmp_path / "whole"))
    assert {tuple(r) for r in surge_alerts(spark, str(tmp_path / "whole"), str(tmp_path / "a")).collect()} == want

    # The same rows in batches that end within an instant, with a stop after the second.
    for i in range(4):
        part = rows[i * len(rows) // 4:(i + 1) * len(rows) // 4]
        raw_rows(spark, part).coalesce(1).write.mode("append").parquet(str(tmp_path / "parts"))
        for file in (tmp_path / "parts").glob("*.parquet"):
            if file.stat().st_mtime > 2_000_000:
                os.utime(file, (1000 * i + 1000,) * 2)
        if i % 2:
            found = surge_alerts(spark, str(tmp_path / "parts"), str(tmp_path / "b"), files_per_trigger=1)
    assert {tuple(r) for r in found.collect()} == want
    assert {tuple(r) for r in surge_alerts(spark, str(tmp_path / "parts"), str(tmp_path / "b")).collect()} == want


def test_known_days_are_looked_through_once():
    looks = []

    class Watched(dict):
        def items(self):
            looks.append("items")
            return super().items()

    days = range(300)
    rows = pd.DataFrame({"loaded": days, "day": days, "cases": [2 ** (day // 7) for day in days], "deaths": None})
    known, alerts = Watched(), Watched()
    _take_up(known, alerts, rows)
    assert len(known) == 300 and alerts and len(looks) <= 2
