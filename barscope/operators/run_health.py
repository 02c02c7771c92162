"""Monthly run health metrics from the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.functions.dates import utc_day

SUCCESS, FAILED = "SUCCESS", "FAILED"


def summarize_monthly_run_health(runs: DataFrame) -> DataFrame:
    """Summarize failures, days without success, durations, row counts and last error by month.

    Months with no runs are omitted. Days outside the log's date range are not counted as missed.
    """
    dated_runs = runs.withColumn("day", utc_day("run_at"))
    succeeded = F.col("status").eqNullSafe(SUCCESS)
    monthly_stats = dated_runs.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("runs"),
        F.count_if(~succeeded).alias("failures"),
        F.count_distinct(F.when(succeeded, F.col("day"))).alias("_good_days"),
        F.avg(F.when(succeeded, F.col("duration_s"))).alias("avg_duration_s"),
        F.max(F.when(succeeded, F.col("rows_processed"))).alias("max_rows"),
        F.max_by("notes", F.when(~succeeded, F.col("run_id"))).alias("last_error"),
    )
    log_range = dated_runs.agg(
        F.struct(F.min("day").alias("first"), F.max("day").alias("last"))
    )
    span_days = F.datediff(
        F.least(F.last_day("month"), "_log.last"), F.greatest("month", "_log.first")
    )
    return monthly_stats.withColumn("_log", log_range.scalar()).select(
        "month",
        "runs",
        "failures",
        (span_days + 1 - F.col("_good_days")).alias("days_without_success"),
        "avg_duration_s",
        "max_rows",
        "last_error",
    )
