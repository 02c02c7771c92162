"""Audit table with one row per run of the daily job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.sources.tables import SCHEMAS
from barscope.storage import files
from barscope.storage.table import create_empty_df
from barscope.warehouse import Warehouse


class AuditLog:
    """Append-only log stored as plain Parquet files. Concurrent writers are not supported."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.path = warehouse.location("job_runs")

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, SCHEMAS["job_runs"])
        return self.spark.read.schema(SCHEMAS["job_runs"]).parquet(self.path)

    def adopt(self, legacy_df: DataFrame) -> None:
        """Backfill missing runs from a legacy log so that the ``run_id`` sequence continues."""
        existing_df = self.read()
        missing_df = legacy_df.join(existing_df, "run_id", "left_anti").select(
            *existing_df.columns
        )
        missing_df.write.parquet(self.path, mode="append")

    def record(
        self,
        run_at: datetime,
        status: str,
        duration_s: float,
        notes: str,
        rows_processed: int = 0,
        anomalies_found: int = 0,
    ) -> None:
        """Append an audit record whose ``run_id`` is the current maximum plus one."""
        record_df = self.read().agg(
            (F.coalesce(F.max("run_id"), F.lit(0)) + 1).alias("run_id"),
            F.lit(run_at).alias("run_at"),
            F.lit(status).alias("status"),
            F.lit(rows_processed).cast("bigint").alias("rows_processed"),
            F.lit(anomalies_found).cast("bigint").alias("anomalies_found"),
            F.lit(float(duration_s)).alias("duration_s"),
            F.lit(notes).alias("notes"),
        )
        record_df.write.parquet(self.path, mode="append")
