"""The memory of Python workers: what they are sent at once, and what they remember."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Rows and bytes that a worker gets at once.
BATCH_ROWS, BATCH_BYTES = 1000, "4m"


def small_batches(spark: SparkSession) -> None:
    """Let the session send rows to Python workers in small batches.

    Spark sends 10,000 rows at once by default.  With whole texts these are held
    several times, in the executor's buffers and in each worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


class Memory(dict):
    """A dict that computes missing values and forgets everything once its keys weigh ``size``.

    Each key weighs 1, or what ``weigh`` says.
    """

    def __init__(self, compute, size: int, weigh=lambda key: 1):
        super().__init__()
        self.compute, self.size, self.weigh, self.held = compute, size, weigh, 0

    def __missing__(self, key):
        if self.held >= self.size:
            self.clear()
            self.held = 0
        self.held += self.weigh(key)
        value = self[key] = self.compute(key)
        return value
