"""Jobs over stored scores, the data dictionary and the load history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.columns import col
from panelframe.operators import order, reports
from panelframe.plans import tables
from panelframe.sources.csv import read_indexed_csv, sink_csv
from panelframe.sources.panel import read_table, union_all
from panelframe.spec import DEFAULT_SPEC
from panelframe.streaming.alerts import surge_alerts
from panelframe.streaming.latest import STORE_FORMAT, upsert_all
from panelframe.streaming.stream import stream_daily_rollup as run_daily_rollup
from panelframe.streaming.stream import stream_latest

SPEC = DEFAULT_SPEC


def _state_root(spark: SparkSession, name: str, base_dir: str) -> str:
    """A state folder per job and input folder, so reruns resume their own
    state and never mix inputs."""
    return tables.job_folder(spark, f"{name}-format{STORE_FORMAT}", base_dir)


def _with_rejected(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    """A report; the headers it rejects are stored beside it."""
    report, rejected = build(tables.score_cells(spark, base_dir))
    rejected.write.mode("overwrite").parquet(f"{tables.job_folder(spark, name, base_dir)}/rejected_headers")
    return report


def regression_score_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_rejected(spark, base_dir, "regression_score_report", reports.regression_report)


def classification_score_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_rejected(spark, base_dir, "classification_score_report", reports.classification_report)


def score_rejected_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers of all stored score files that no report uses."""
    both = [tables.score_cells(spark, base_dir), read_table(spark, tables.table_path(base_dir, "score_backfill"))]
    return reports.rejected_headers(union_all(both)).select("run_id", "source_file", "header", "report")


def nth_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """The third record of every score file, which holds its scores."""
    return reports.nth_record(tables.score_cells(spark, base_dir), 3).select(
        "run_id", "source_file", col("row_pos").cast("int"), "header", "value")


def append_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    dictionary = tables.dictionary(spark, base_dir)
    extra = reports.missing_covariate_entries(dictionary, tables.covariates(spark, base_dir).columns)
    return reports.append_rows(dictionary, extra)


def export_csv_with_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the regression report with a leading 0-based index (ordered by
    run, then experiment by code point) and return the file read back."""
    report, _ = reports.regression_report(tables.score_cells(spark, base_dir))
    indexed = order.row_index(report, [col("run_id").asc(), col("Experiment").asc()], "index")
    path = _state_root(spark, "exports/regression_report", base_dir)
    sink_csv(indexed.select("index", "Experiment", "R2", "MSE", "RMSE"), path, index="index")
    back = read_indexed_csv(spark, path, "index int, Experiment string, R2 double, MSE double, RMSE double")
    return back


def panel_upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the feed's load batches in order to the stored latest table."""
    return upsert_all(spark, tables.raw_panel(spark, base_dir),
                      _state_root(spark, "panel_upsert_latest", base_dir), SPEC)


def panel_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed into the latest table and return the table."""
    return stream_latest(spark, tables.table_path(base_dir, "policy_panel"),
                         _state_root(spark, "panel_stream_ingest", base_dir), SPEC)


def stream_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed and maintain daily totals of the latest versions."""
    return run_daily_rollup(spark, tables.table_path(base_dir, "policy_panel"),
                            _state_root(spark, "stream_daily_rollup", base_dir), SPEC)


def stream_surge_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed and alert on jurisdictions whose weekly new cases doubled."""
    return surge_alerts(spark, tables.table_path(base_dir, "policy_panel"), tables.job_folder(spark, "stream_surge_alerts", base_dir), SPEC)
