"""Score reports: stored wide model-score files reshaped into long tables.

Score files arrive melted as cells ``(run_id, source_file, row_pos, header,
value)``; the values sit in data row 2 of each file.  Regression headers are
``<experiment>_<metric><suffix>``; classification headers ``<model>.<metric>``.
Reshaping is an unpivot-free pivot: cells are labelled with native string
functions and grouped by (run, experiment) with the metric values pivoted
into columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelframe.functions.columns import col, escape_underscores, replace_first

# Metric tokens of regression headers, tested in this order.
REGRESSION_METRICS = (("_r2", "R2"), ("_mse", "MSE"), ("_rmse", "RMSE"))

# Classification metric names (trimmed, lower case) and their report columns.
CLASSIFICATION_METRICS = {
    "f1 weighted": "F1_Score",
    "f1 cv": "F1_Score_CV",
    "precision": "Precision_Score",
    "recall": "Recall_Score",
}


def run_label(file_name) -> F.Column:
    """``Lag<k>`` from the whole number after ``_lag`` in a file name, else
    ``NoLag``."""
    k = F.regexp_extract(file_name, r"_lag([0-9]+)", 1)
    return F.when(k != "", F.concat(F.lit("Lag"), k)).otherwise(F.lit("NoLag"))


def label_regression_cells(cells: DataFrame, prefix: str = "reg_scores", row_pos: int = 2) -> DataFrame:
    """Regression cells of data row ``row_pos`` with their metric (null when
    the header holds no known metric token) and experiment name."""
    rows = cells.where(col("source_file").startswith(prefix) & (col("row_pos") == row_pos))
    h = col("header")
    metric = F.lit(None).cast("string")
    token = F.lit(None).cast("string")
    for tok, name in reversed(REGRESSION_METRICS):
        hit = h.contains(tok)
        metric = F.when(hit, F.lit(name)).otherwise(metric)
        token = F.when(hit, F.lit(tok)).otherwise(token)
    label = run_label(col("source_file"))
    experiment = F.lit(None).cast("string")
    for tok, _ in REGRESSION_METRICS:
        experiment = F.when(token == tok, replace_first(h, tok, F.concat(F.lit("_"), label))) \
            .otherwise(experiment)
    return rows.select("run_id", "source_file", "header", "value", metric.alias("metric"),
                       escape_underscores(experiment).alias("Experiment"))


def regression_report(cells: DataFrame):
    """(run_id, Experiment, R2, MSE, RMSE), values passed through, and the
    rejected headers (run_id, source_file, header)."""
    labelled = label_regression_cells(cells)
    rejected = labelled.where(col("metric").isNull()).select("run_id", "source_file", "header")
    report = (labelled.where(col("metric").isNotNull())
              .groupBy("run_id", "Experiment")
              .pivot("metric", [m for _, m in REGRESSION_METRICS])
              .agg(F.max("value")))
    return report.select("run_id", "Experiment", "R2", "MSE", "RMSE"), rejected


def classification_report(cells: DataFrame, prefix: str = "cls_scores", row_pos: int = 2):
    """(run_id, Experiment, F1_Score, F1_Score_CV, Precision_Score,
    Recall_Score): one row per run and model; and the rejected headers."""
    rows = cells.where(col("source_file").startswith(prefix) & (col("row_pos") == row_pos))
    h = col("header")
    has_dot = F.instr(h, ".") > 0
    model = F.substring_index(h, ".", 1)
    metric_raw = F.lower(F.trim(F.substring(h, F.instr(h, ".") + 1, 1 << 30)))
    mapping = F.create_map(*[F.lit(x) for kv in CLASSIFICATION_METRICS.items() for x in kv])
    metric = F.when(has_dot, mapping[metric_raw])
    labelled = rows.select("run_id", "source_file", "header", "value",
                           model.alias("Experiment"), metric.alias("metric"))
    rejected = labelled.where(col("metric").isNull()).select("run_id", "source_file", "header")
    names = list(CLASSIFICATION_METRICS.values())
    report = (labelled.where(col("metric").isNotNull())
              .groupBy("run_id", "Experiment").pivot("metric", names).agg(F.max("value")))
    return report.select("run_id", "Experiment", *names), rejected


def rejected_headers(cells: DataFrame) -> DataFrame:
    """The headers that the two reports leave out, per run and file."""
    by_report = {"regression": regression_report(cells)[1], "classification": classification_report(cells)[1]}
    regression, classification = (rows.distinct().withColumn("report", F.lit(name)) for name, rows in by_report.items())
    return regression.unionByName(classification)


def nth_record(cells: DataFrame, n: int) -> DataFrame:
    """The cells of each file's ``n``-th record (from 1), whatever its ``row_pos``;
    files with fewer records give none."""
    order = F.dense_rank().over(Window.partitionBy("run_id").orderBy("row_pos"))
    return cells.withColumn("_record", order).where(col("_record") == n).drop("_record")


def append_rows(dictionary: DataFrame, extra: DataFrame) -> DataFrame:
    """Dictionary rows in file order, then ``extra`` rows (only the
    dictionary's columns), numbered by ``position`` from 0.

    File order comes from the Parquet row index; the dictionary is a small,
    fixed-size table, so numbering it with one window is bounded.
    """
    cols = [c for c in dictionary.columns]
    base = dictionary.select(*[col(c) for c in cols], F.lit(0).alias("_part"),
                             F.col("_metadata.file_path").alias("_f"),
                             F.col("_metadata.row_index").alias("_i"))
    more = extra.select(*[col(c) if c in extra.columns else F.lit(None).cast("string").alias(c)
                          for c in cols],
                        F.lit(1).alias("_part"), F.lit("").alias("_f"),
                        col("_order").cast("bigint").alias("_i"))
    w = Window.orderBy("_part", "_f", "_i")
    return (base.unionByName(more)
            .select((F.row_number().over(w) - 1).cast("int").alias("position"),
                    *[col(c) for c in cols]))


def missing_covariate_entries(dictionary: DataFrame, covariate_columns: list[str],
                              kind: str = "Numerical", key: str = "CountryCode") -> DataFrame:
    """Dictionary entries for covariate columns the dictionary lacks: name,
    kind ``Numerical``, other fields null, in the covariates' column order.

    The candidate names come from the covariate table's schema; Spark matches
    them against the dictionary names with trailing white space removed.
    """
    spark = dictionary.sparkSession
    names = [c for c in covariate_columns if c != key]
    cands = spark.createDataFrame([(n, i) for i, n in enumerate(names)],
                                  "Column_Name string, _order int")
    known = dictionary.select(F.regexp_replace(col("Column_Name"), r"\s+$", "").alias("Column_Name"))
    return (cands.join(known, "Column_Name", "left_anti")
            .withColumn("Measurement_2", F.lit(kind)))
