"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size of a computed lookup table that is still broadcast to every task;
# above it the join is a shuffle join and adaptive execution splits skewed keys.
BROADCAST_MAX_BYTES = 16 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that store tables (typed panel, clean panel, upsert state, stream
    checkpoints, exports) write below it, so every executor sees the same
    files.  When the setting is missing in a local session (tests, a laptop)
    a fresh temporary folder is used and recorded in the session; on a cluster
    the setting must be given.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # The setting is fixed once the context starts; a local session
        # records its fresh folder as the context's checkpoint folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelframe-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<spark.checkpoint.dir>/panelframe``."""
    sub = "/".join(p.strip("/") for p in parts)
    return f"{checkpoint_root(spark)}/panelframe/{sub}"


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared work folder."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used where a plan with a nondeterministic step (range-partition sampling,
    row ids) must be read more than once with the same result, and where an
    intermediate is small and reused.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sized_broadcast(small: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Return ``small`` with a broadcast hint if its values take at most ``max_bytes``.

    The table is frozen first, so measuring its size does not recompute the
    plan behind it.  Above the bound no hint is given: the planner uses a
    shuffle join and adaptive execution handles skewed keys.
    """
    frozen = freeze(small)
    width = F.lit(0)
    for name, kind in frozen.dtypes:
        width = width + (F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0)) if kind in ("string", "binary") else F.lit(8))
    size = frozen.agg(F.sum(width.cast("long"))).first()[0] or 0
    return F.broadcast(frozen) if size <= max_bytes else frozen


def snapshot(df: DataFrame) -> DataFrame:
    """``df`` stored as Parquet in the work folder and read back.

    For long tables that several passes read: each pass reads only its columns, and
    the files take far less room than a checkpoint's rows.
    """
    path = fresh_work_path(df.sparkSession, "snapshot")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_methods(spark: SparkSession):
    """Has Spark split the code of steps with many expressions while a job runs.

    The JVM never compiles a method of more than 8,000 bytes, and sometimes fails to compile
    the long loop over a wide table's rows at about 4,600, which then takes five times as
    long.  By default Spark puts a step's code into one method of up to 65,535.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "4000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def kept():
    """Keeps tables that a job reads in several passes, and releases them after it.

    Gives a function that keeps a DataFrame in memory, spilling to disk; a lost
    executor recomputes its blocks from lineage.  What the job returns has to be
    materialised inside the block.
    """
    held: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        held.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    try:
        yield keep
    finally:
        for df in held:
            df.unpersist()
