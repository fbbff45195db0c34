"""Keeping the latest version of every jurisdiction-day, batch by batch.

The stored table holds, per key (entity, region, raw day), the version with
the greatest load time, and the set of row fingerprints seen for the key, so
``version_count`` counts distinct rows and re-applying a batch (or replaying
it after a stop) changes nothing.  Merging is one aggregation per batch:
copies of a row collapse map-side before the shuffle.

The log also holds each batch's number of rows and a digest of them.  A batch
that has grown since it was applied, such as a load month that is not over, has
another digest and is merged again; its old rows change nothing.

Storage: the table is partitioned by calendar month of the day.  A batch adds
its merged rows to the months it touches, in a new numbered folder, and then
records (batch id, folder, months) in an applied-batches log.  A month that has
``MOST_FOLDERS`` folders is merged with the batch and rewritten whole, so rows
are not written again for each batch and readers never merge many folders.  The
current table is, for each month, its last whole folder and those added since,
merged by key.  A stop before the log entry leaves the old folders in force and
the batch unapplied; the rerun writes the same folder again.  Only a log that does not exist counts as
empty: any other fault while reading it stops the run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.columns import col
from panelframe.spec import DEFAULT_SPEC, PanelSpec

# Version of the stored layout and merge rule; part of every store's path, so
# a store written under an earlier rule is never resumed by this one.
STORE_FORMAT = 6

# Folders that a month may have before a batch merges them into one.
MOST_FOLDERS = 12

STATE_SCHEMA = ("CountryCode string, RegionCode string, Date int, ingested_at timestamp_ntz, "
                "ConfirmedCases bigint, ConfirmedDeaths bigint, versions array<bigint>, month int")
LOG_SCHEMA = "batch_id string, seq int, month int, content string, whole boolean"


def fingerprint(df: DataFrame) -> F.Column:
    """64-bit hash of a whole row: equal rows share it.

    The hash skips null values, so each column's null flag is hashed beside
    it; otherwise rows that differ only in where a null sits (null then 0
    against 0 then null) would share a fingerprint.
    """
    return F.xxhash64(*[x for c in df.columns for x in (col(c), col(c).isNull())])


def versions_of(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw loads reduced to the columns the latest table keeps, plus the row
    fingerprint ``h``."""
    return raw.select(col(spec.entity), col(spec.region), col(spec.date), col(spec.version),
                      col("ConfirmedCases"), col("ConfirmedDeaths"), fingerprint(raw).alias("h"))


def merge_latest(current: DataFrame | None, batch: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """State rows merged with a batch of versions (``versions_of`` rows)."""
    # Copies of a row collapse before the shuffle.
    incoming = _merged(batch, F.collect_set("h"), spec)
    return incoming if current is None else merge_states(current.unionByName(incoming), spec)


def merge_states(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """State rows of several folders merged into one for each key."""
    return _merged(rows, F.array_distinct(F.flatten(F.collect_list("versions"))), spec)


def _merged(rows: DataFrame, versions: F.Column, spec: PanelSpec) -> DataFrame:
    """Per key: the row with the greatest load time and the union of fingerprints.

    Rows loaded at the same instant are ranked by cases, then deaths (greatest
    first, nulls last), so the kept values never depend on batch sizes or arrival
    order.
    """
    key, kept = [col(k) for k in spec.key], [spec.version, "ConfirmedCases", "ConfirmedDeaths"]
    merged = rows.groupBy(*key).agg(F.max(F.struct(*[col(c) for c in kept])).alias("_b"), F.array_sort(versions).alias("versions"))
    return merged.select(*key, *[col("_b").getField(c).alias(c) for c in kept], "versions",
                         (col(spec.date) / 100).cast("int").alias("month"))


class MonthlyStore:
    """A table partitioned by month, which grows by folders, with a log of
    applied batches (see the module notes)."""

    def __init__(self, spark: SparkSession, root: str, schema: str = STATE_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._log: list | None = None  # read once, then kept in step with writes

    @property
    def log_path(self) -> str:
        return f"{self.root}/_applied"

    def log(self) -> list[tuple[str, int, int, str, bool]]:
        """Applied (batch_id, seq, month, content, whole) entries."""
        if self._log is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._log = []  # no batch applied yet
            else:
                self._log = [tuple(r) for r in rows.collect()]
        return self._log

    def applied(self) -> dict[str, str]:
        """The content that each applied batch had last."""
        return {b: content for b, _, _, content, _ in sorted(self.log(), key=lambda entry: entry[1])}

    def folders(self, months=None) -> dict[int, list[int]]:
        """The folders in force of each month (optionally only of some)."""
        found: dict[int, list[int]] = {}
        for _, seq, month, _, whole in sorted(self.log(), key=lambda entry: entry[1]):
            if months is None or month in months:
                found[month] = [seq] if whole else [*found.get(month, []), seq]
        return found

    def current(self, months=None) -> DataFrame | None:
        """The rows of the folders in force (optionally only of some months), or None if
        empty.  Folders added to a month may repeat its keys."""
        by_seq: dict[int, list[int]] = {}
        for month, folders in self.folders(months).items():
            for seq in folders:
                by_seq.setdefault(seq, []).append(month)
        parts = [self.spark.read.schema(self.schema).parquet(f"{self.root}/data/seq={s:06d}")
                 .where(col("month").isin(ms)) for s, ms in sorted(by_seq.items())]
        return reduce(lambda a, b: a.unionByName(b), parts) if parts else None

    def write(self, batch_id: str, rows: DataFrame, months: list[int], content: str = "", whole=None) -> None:
        """Store ``rows`` and log the batch.  They replace what the months in ``whole``
        (default: all) had, and are added to the others."""
        seq = max([entry[1] for entry in self.log()], default=0) + 1
        # Few files for each month, however many tasks merged it.
        (rows.hint("rebalance", "month").write.mode("overwrite").partitionBy("month")
         .parquet(f"{self.root}/data/seq={seq:06d}"))
        entries = [(batch_id, seq, m, content, whole is None or m in whole) for m in months]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").json(
            self.log_path)
        self._log = self.log() + entries


def touched_months(batch: DataFrame, date: str = "Date") -> list[int]:
    """Calendar months (YYYYMM) of a batch's days: at most the months of the
    fixed date span, read on the driver."""
    return sorted(r[0] for r in batch.select((col(date) / 100).cast("int")).distinct().collect())


def apply_batch(store: MonthlyStore, batch_id: str, batch: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                months: list[int] | None = None, content: str = "") -> bool:
    """Upsert one batch of versions into the store; returns False when it was
    applied before with the same ``content`` (nothing changes).  ``months`` are
    the calendar months the batch touches, when already known."""
    if store.applied().get(batch_id) == content:
        return False
    if months is None:
        months = touched_months(batch, spec.date)
    if not months:
        return False
    full = [m for m, folders in store.folders(months).items() if len(folders) >= MOST_FOLDERS]
    merged = merge_latest(store.current(full), batch, spec)
    store.write(batch_id, merged, months, content, whole=full)
    return True


def latest_states(store: MonthlyStore, months=None, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame | None:
    """The stored state, one row for each key (optionally only of some months), or
    None if empty."""
    rows = store.current(months)
    return None if rows is None else merge_states(rows, spec)


def latest_table(store: MonthlyStore, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The stored latest versions with their distinct-version counts."""
    cur = latest_states(store, spec=spec)
    if cur is None:
        cur = store.spark.createDataFrame([], store.schema)
    return cur.select(col(spec.entity), col(spec.region), col(spec.date), col(spec.version),
                      "ConfirmedCases", "ConfirmedDeaths",
                      F.size("versions").cast("bigint").alias("version_count"))


INITIAL_BATCH = "0000-initial"


def stage_batches(raw: DataFrame, path: str, initial_before: str = "2021-01-01",
                  spec: PanelSpec = DEFAULT_SPEC) -> dict[str, tuple[list[int], str]]:
    """Store the feed's versions at ``path``, split by load time: everything
    before ``initial_before``, then one batch per calendar month of load time.

    Returns for each batch, in order, the calendar months of its days and a
    digest of its content.  The raw feed is read once, and the list is bounded by
    the load months times the months of the date span.
    """
    t = col(spec.version)
    batch = F.when(t < F.lit(initial_before).cast("timestamp_ntz"), F.lit(INITIAL_BATCH)).otherwise(F.date_format(t, "yyyy-MM"))
    (versions_of(raw, spec).where(col(spec.date).isNotNull()).withColumn("batch", batch).hint("rebalance", "batch")
     .write.mode("overwrite").partitionBy("batch").parquet(path))
    found = (raw.sparkSession.read.schema(STAGED_SCHEMA).parquet(path)
             .groupBy("batch", (col(spec.date) / 100).cast("int").alias("m"))
             .agg(F.count("*").alias("n"), F.sum(F.pmod("h", F.lit(2**31 - 1))).alias("s")).collect())
    batches: dict[str, tuple[list[int], str]] = {}
    for name in sorted({r["batch"] for r in found}):
        parts = [r for r in found if r["batch"] == name]
        batches[name] = (sorted(r["m"] for r in parts), f"{sum(r['n'] for r in parts)}-{sum(r['s'] for r in parts)}")
    return batches


STAGED_SCHEMA = ("CountryCode string, RegionCode string, Date int, ingested_at timestamp_ntz, "
                 "ConfirmedCases bigint, ConfirmedDeaths bigint, h bigint, batch string")


def upsert_all(spark: SparkSession, raw: DataFrame, root: str,
               spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Apply every load batch in order, skipping those applied with the same
    content, and return the stored table."""
    store = MonthlyStore(spark, root)
    staged = f"{store.root}/incoming"
    for batch_id, (months, content) in stage_batches(raw, staged, spec=spec).items():
        batch = spark.read.schema(STAGED_SCHEMA).parquet(staged).where(col("batch") == batch_id)
        apply_batch(store, batch_id, batch, spec, months, content)
    return latest_table(store, spec)
