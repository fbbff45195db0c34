"""Alerts from the streamed panel when a jurisdiction's weekly new cases double.

The state of a jurisdiction holds the latest counts of its days and the alerts raised
so far; the date span bounds both.  Rows are taken up instant by instant.  More rows of
the last instant may come with the next micro-batch, so the alerts of that instant are
judged again then, and results don't depend on where batches end.

Each micro-batch writes all alerts of the jurisdictions it touched to a folder of its own,
and the newest folder counts.  A batch that is repeated after a stop overwrites its folder
and starts from the same checkpointed state, so no alert is lost or doubled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelframe.functions.columns import col, compact_date
from panelframe.spec import DEFAULT_SPEC, PanelSpec
from panelframe.streaming.stream import stream_location

#: Weekly new cases from which a doubling counts.
LEAST_CASES = 10

_ALERT = "day int, alerted_at timestamp_ntz, new_cases bigint, previous_cases bigint, stands boolean"


def _surge(known: dict[int, list], day: int) -> tuple[int, int] | None:
    """New cases of the week up to ``day`` and of the week before, if they doubled."""
    now, then, before = known.get(day), known.get(day - 7), known.get(day - 14)
    if not (now and then and before) or now[1] is None or then[1] is None or before[1] is None:
        return None
    new, previous = now[1] - then[1], then[1] - before[1]
    return (new, previous) if previous >= LEAST_CASES and new >= 2 * previous else None


def _numbers(column: pd.Series) -> list[int | None]:
    return [None if missing else int(x) for x, missing in zip(column.tolist(), column.isna().tolist())]


def _days_by_instant(versions: dict[int, list], instants: set[int]) -> dict[int, list[int]]:
    """The days whose version or alert is of one of the instants."""
    found: dict[int, list[int]] = {}
    for day, version in versions.items():
        if version[0] in instants:
            found.setdefault(version[0], []).append(day)
    return found


def _take_up(known: dict[int, list], alerts: dict[int, list], rows: pd.DataFrame) -> None:
    """Bring the known counts and the alerts up to date with rows of (loaded, day, cases, deaths).

    What is known already is looked through once, not for each instant.
    """
    rows = rows.sort_values("loaded", kind="stable")
    instants = rows["loaded"].tolist()
    known_then, alerted_then = (_days_by_instant(part, set(instants)) for part in (known, alerts))
    rank = lambda v: tuple((x is not None, x or 0) for x in v[1:])
    for loaded, same in groupby(zip(instants, rows["day"].tolist(), _numbers(rows["cases"]), _numbers(rows["deaths"])), itemgetter(0)):
        changed = set(known_then.get(loaded, ()))
        for day in alerted_then.get(loaded, ()):
            del alerts[day]
        for _, day, cases, deaths in same:
            day, version = int(day), [loaded, cases, deaths]
            old = known.get(day)
            if old is None or loaded > old[0] or loaded == old[0] and rank(version) > rank(old):
                known[day] = version
                changed.add(day)
        for day in {day + later for day in changed for later in (0, 7, 14)}:
            if day not in alerts and (found := _surge(known, day)):
                alerts[day] = [loaded, *found]


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known, alerts = ({int(day): value for day, value in part.items()} for part in json.loads(state.get[0] if state.exists else "[{}, {}]"))
    rows = pd.concat(list(batches))
    rows["loaded"] = rows["loaded"].to_numpy("datetime64[us]").astype("int64")
    _take_up(known, alerts, rows)
    state.update((json.dumps([known, alerts]),))
    # A row without a day stands for a jurisdiction, so that withdrawn alerts are replaced too.
    found = [(None, None, None, None, None)] + [
        (day, pd.Timestamp(loaded, unit="us"), new, previous, _surge(known, day) is not None) for day, (loaded, new, previous) in alerts.items()]
    out = pd.DataFrame(found, columns=["day", "alerted_at", "new_cases", "previous_cases", "stands"])
    out = out.astype({"day": "Int32", "alerted_at": "datetime64[us]", "new_cases": "Int64", "previous_cases": "Int64", "stands": "boolean"})
    out.insert(0, "country", key[0])
    out.insert(1, "region", pd.Series([key[1]] * len(out), dtype=object))
    yield out


def surge_alerts(spark: SparkSession, path: str, root: str, spec: PanelSpec = DEFAULT_SPEC, files_per_trigger: int | None = None) -> DataFrame:
    """Take up what is new in the feed at ``path`` and return all alerts.

    One row for each jurisdiction and day whose weekly new cases were at some instant
    at least twice those of the week before: when that was first known, both numbers
    then, and whether it still ``stands``.  State and alerts are kept below ``root``.
    """
    folder, pattern = stream_location(spark, path)
    reader = spark.readStream.schema(spec.raw_schema)
    for option, value in (("pathGlobFilter", pattern), ("maxFilesPerTrigger", files_per_trigger)):
        reader = reader.option(option, value) if value else reader
    cases, deaths = spec.outcomes
    rows = reader.parquet(folder).select(
        col(spec.entity).alias("country"), col(spec.region).alias("region"), col(spec.version).alias("loaded"),
        F.unix_date(compact_date(col(spec.date))).alias("day"), col(cases).alias("cases"), col(deaths).alias("deaths"))
    alerts = rows.groupBy("country", "region").applyInPandasWithState(
        _watch, f"country string, region string, {_ALERT}", "seen string", "update", GroupStateTimeout.NoTimeout)

    def store(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/alerts/epoch={epoch}")

    (alerts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    stored = spark.read.schema(f"country string, region string, {_ALERT}, epoch bigint").parquet(f"{root}/alerts")
    newest = F.rank().over(Window.partitionBy("country", "region").orderBy(F.desc("epoch")))
    return stored.withColumn("_rank", newest).where("_rank = 1 and day is not null").select(
        F.col("country").alias(spec.entity), F.col("region").alias(spec.region), F.date_from_unix_date("day").alias(spec.date),
        "alerted_at", "new_cases", "previous_cases", "stands")
