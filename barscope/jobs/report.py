"""Write the report: five chart datasets as Parquet and up to three sheets as CSV."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from barscope.jobs.concurrency import run_concurrently
from barscope.operators import reports
from barscope.operators.bars import BAR_KEY
from barscope.operators.joins import fits_broadcast
from barscope.operators.partitions import repartition_by_symbol, estimate_task_count
from barscope.storage import files
from barscope.storage.parquet import write_parquet
from barscope.storage.scratch import CountedRows, scratch_scope
from barscope.storage.sheets import read_sheet, write_sheet
from barscope.storage.table import MissingTableError, create_empty_df
from barscope.warehouse import Warehouse

CHART_SCHEMAS = {
    "price_history": (
        "symbol string, date date, panel int, close double, ma_20 double, anomaly_close double"
    ),
    "return_histogram": "symbol string, bin int, bin_low double, bin_high double, bars bigint",
    "return_sigma_bands": (
        "symbol string, label string, bars bigint, mean_return double, lower_band double, "
        "upper_band double"
    ),
    "anomaly_timeline": "symbol string, date date, severity string, lane int, label string",
    "volatility_ranking": "symbol string, avg_volatility double, position bigint",
}
SHEET_SCHEMAS = {
    "symbol_stats_report": (
        "symbol string, trading_days bigint, avg_close double, min_close double, max_close double, "
        "avg_daily_return double, avg_volatility double, avg_volume_ratio double"
    ),
    "anomaly_listing": (
        "symbol string, company string, date date, close double, daily_return_pct double, "
        "anomaly_score int, severity string, anomaly_direction string"
    ),
    "severity_counts": "symbol string, severity string, anomalies bigint",
}


def run_report_job(
    warehouse: Warehouse, chart_symbols: int | None = None
) -> dict[str, int]:
    """Rebuild the report from the stored tables and return the row count of each dataset.

    The two anomaly sheets are skipped if no anomalies are stored. All datasets are published
    atomically, so readers never see a mix of two reports. ``chart_symbols`` limits the price chart
    to the first N symbols.
    """
    market_data = warehouse.market_data.read()
    anomalies = warehouse.anomalies.read()
    spark = warehouse.spark
    report_folder = warehouse.folder("report")
    version_path = report_folder.next_version()
    row_counts = {}
    partitioned_df = repartition_by_symbol(
        market_data, estimate_task_count(market_data, wide=True)
    )

    def write_dataset(
        name: str, build: Callable[..., DataFrame], *inputs: DataFrame
    ) -> None:
        dataset = CountedRows(build(*inputs))
        writer = write_sheet if name in SHEET_SCHEMAS else write_parquet
        writer(dataset.rows, f"{version_path}/{name}")
        row_counts[name] = dataset.count

    def write_ordered_charts(summary: reports.SymbolSummary) -> None:
        panels, lanes, ranking = summary.numbered()
        if chart_symbols is not None:
            panels = panels.filter(panels.panel < chart_symbols)
        # If the anomalies are too large to broadcast, one shuffle by symbol serves both the
        # anomaly join and the panel join.
        bars = (
            market_data
            if fits_broadcast(anomalies[*BAR_KEY, "anomaly_score"])
            else partitioned_df
        )
        run_concurrently(
            spark,
            partial(
                write_dataset,
                "price_history",
                reports.price_panels,
                bars,
                anomalies,
                panels,
            ),
            partial(
                write_dataset,
                "anomaly_timeline",
                reports.anomaly_lanes,
                anomalies,
                lanes,
            ),
            partial(write_dataset, "volatility_ranking", lambda: ranking),
        )

    def write_summary_datasets() -> None:
        summary = reports.SymbolSummary(market_data, anomalies)
        steps = [
            partial(write_ordered_charts, summary),
            partial(write_dataset, "return_sigma_bands", summary.return_sigma_bands),
            partial(write_dataset, "symbol_stats_report", summary.sheet),
        ]
        if summary.has_anomalies:
            steps.append(
                partial(
                    write_dataset, "anomaly_listing", reports.anomaly_listing, anomalies
                )
            )
            steps.append(
                partial(
                    write_dataset, "severity_counts", reports.severity_counts, anomalies
                )
            )
        run_concurrently(spark, *steps)

    with scratch_scope():
        write_histogram = partial(
            write_dataset, "return_histogram", reports.return_histogram, partitioned_df
        )
        run_concurrently(spark, write_summary_datasets, write_histogram)
    report_folder.publish(version_path)
    return {
        name: row_counts[name]
        for name in CHART_SCHEMAS | SHEET_SCHEMAS
        if name in row_counts
    }


def read_report(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the datasets of the current report. Skipped sheets are returned as empty DataFrames."""
    spark = warehouse.spark
    version_path = warehouse.folder("report").current_version()
    if version_path is None:
        raise MissingTableError(
            f"no report has been stored at {warehouse.location('report')}"
        )
    charts = {
        name: spark.read.schema(schema).parquet(f"{version_path}/{name}")
        for name, schema in CHART_SCHEMAS.items()
    }
    sheets = {
        name: create_empty_df(spark, schema) for name, schema in SHEET_SCHEMAS.items()
    }
    for name in sheets.keys() & files.list_names(spark, version_path):
        sheets[name] = read_sheet(spark, f"{version_path}/{name}", SHEET_SCHEMAS[name])
    return charts | sheets


def export_sheet(
    df: DataFrame, warehouse: Warehouse, name: str, skip_if_empty: bool = False
) -> DataFrame:
    """Overwrite a standalone CSV sheet outside the report and read it back."""
    folder = warehouse.folder(name)
    version_path = folder.next_version()
    if skip_if_empty and df.isEmpty():
        folder.publish(version_path)
        return df.limit(0)
    write_sheet(df, version_path)
    folder.publish(version_path)
    return read_sheet(warehouse.spark, version_path, df.schema)
