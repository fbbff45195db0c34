"""Structured Streaming over the panel feed.

The feed is read as a file stream.  Exact repeats are dropped in two places:
repeats that arrive within ``REPEAT_WINDOW`` of each other by streaming
deduplication on (key, row fingerprint), watermarked on the arrival time
rather than the load time, so no revision is ever dropped as late and the
state holds only that window of arrivals; repeats further apart by the store,
which keeps every key's fingerprints.  Each micro-batch is upserted into the
month-partitioned latest table of :mod:`panelframe.streaming.latest` from
``foreachBatch``.  The upsert is idempotent and keyed by the micro-batch id,
so a restart from the checkpoint that replays a batch neither loses nor
doubles anything.  The daily rollup recomputes the totals of the months a
micro-batch touched from the latest table, so a late revision replaces its
day's earlier contribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.columns import col
from panelframe.spec import DEFAULT_SPEC, PanelSpec
from panelframe.streaming.latest import (MonthlyStore, apply_batch, latest_states, latest_table,
                                         touched_months, versions_of)

DAILY_SCHEMA = "Date int, cases bigint, deaths bigint, jurisdictions bigint, month int"

# How long the streaming deduplication remembers a version after it arrived.
REPEAT_WINDOW = "1 hour"


def panel_stream(spark: SparkSession, path: str, spec: PanelSpec = DEFAULT_SPEC,
                 files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream of distinct versions (key, load time,
    outcomes, fingerprint ``h``)."""
    reader = spark.readStream.schema(spec.raw_schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, pattern = stream_location(spark, path)
    if pattern is not None:
        reader = reader.option("pathGlobFilter", pattern)
    versions = (versions_of(reader.parquet(folder), spec)
                .withColumn("_arrived", F.current_timestamp())
                .withWatermark("_arrived", REPEAT_WINDOW))
    return (versions.dropDuplicatesWithinWatermark([spec.entity, spec.region, spec.date, "h"])
            .drop("_arrived"))


def stream_location(spark: SparkSession, path: str):
    """A file stream watches a folder: a table stored as one file is watched
    through its parent folder with a file-name filter.  The table is a single
    file when its file list is that one path."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return path.rstrip("/")[: -len(name) - 1], name
    return path, None


def daily_totals_for(latest_rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per raw day: sums of the kept outcomes (0 when all null) and kept rows."""
    return (latest_rows.groupBy(col(spec.date))
            .agg(F.coalesce(F.sum("ConfirmedCases"), F.lit(0)).cast("bigint").alias("cases"),
                 F.coalesce(F.sum("ConfirmedDeaths"), F.lit(0)).cast("bigint").alias("deaths"),
                 F.count(F.lit(1)).alias("jurisdictions"))
            .withColumn("month", (col(spec.date) / 100).cast("int")))


def run_latest_stream(spark: SparkSession, path: str, root: str, with_daily: bool = False,
                      spec: PanelSpec = DEFAULT_SPEC, files_per_trigger: int | None = None):
    """Process everything available in the feed (restartable from
    ``<root>/checkpoint``) and return (latest store, daily store or None)."""
    latest = MonthlyStore(spark, f"{root}/latest")
    daily = MonthlyStore(spark, f"{root}/daily", DAILY_SCHEMA) if with_daily else None

    def upsert(batch: DataFrame, epoch: int) -> None:
        batch_id = f"epoch-{epoch}"
        batch = batch.persist()
        try:
            months = touched_months(batch, spec.date)
            apply_batch(latest, batch_id, batch, spec)
            if daily is not None and months and batch_id not in daily.applied():
                current = latest_states(latest, months, spec)
                daily.write(batch_id, daily_totals_for(current, spec), months)
        finally:
            batch.unpersist()

    query = (panel_stream(spark, path, spec, files_per_trigger).writeStream
             .foreachBatch(upsert)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return latest, daily


def stream_latest(spark: SparkSession, path: str, root: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Latest version per jurisdiction-day after the whole feed has arrived."""
    latest, _ = run_latest_stream(spark, path, root, spec=spec)
    return latest_table(latest, spec)


def stream_daily_rollup(spark: SparkSession, path: str, root: str,
                        spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily totals of the latest versions after the whole feed has arrived."""
    _, daily = run_latest_stream(spark, path, root, with_daily=True, spec=spec)
    cur = daily.current()
    if cur is None:
        cur = spark.createDataFrame([], DAILY_SCHEMA)
    return cur.select(col(spec.date), "cases", "deaths", "jurisdictions")
