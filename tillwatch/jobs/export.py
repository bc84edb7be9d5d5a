"""Export stage: publish the chain-wide dashboard document and one document per store."""

import logging
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import total, cast_decimals_to_double
from tillwatch.functions.scoring import DROP, SPIKE
from tillwatch.operators import reports
from tillwatch.operators.anomalies import (
    compare_to_baseline,
    compute_anomaly_kpis,
    trailing_window,
)
from tillwatch.operators.dedup import count_sales, combine_single_row_frames
from tillwatch.operators.quality import RawProfile
from tillwatch.session import utc_now
from tillwatch.sources.files import Location
from tillwatch.sources.json_document import read_flattened_document, write_document
from tillwatch.sources.warehouse import CleanTable, Warehouse

log = logging.getLogger(__name__)

# Dashboard array names, keyed by the first field of their records.
_SECTIONS = {
    "date": "timeline",
    "store_id": "store_data",
    "cat": "cat_data",
    "region": "region_data",
    "month": "monthly_data",
}


def timeline(results: DataFrame) -> DataFrame:
    """Map anomaly results to the dashboard's field names, oldest first, filling null metrics with 0."""
    return results.orderBy("sale_date", F.asc_nulls_last("weekday")).select(
        results.sale_date.cast("string").alias("date"),
        "weekday",
        F.zeroifnull("daily_sales").alias("sales"),
        F.zeroifnull("rolling_7day").alias("rolling"),
        F.zeroifnull("pct_deviation").alias("dev"),
        results.anomaly_type.alias("type"),
    )


def _refresh_totals(clean: CleanTable) -> DataFrame:
    """Refresh the stored date, store and product totals to the clean table's current version and return them.

    Totals are committed together with their source version, so no merge is missed or double-counted.
    The full history is aggregated only on the first run and after a month has been overwritten.
    """
    totals_version = clean.summed_version()
    current_version = clean.version()
    if not totals_version or totals_version < current_version:
        if changes := totals_version and clean.changes(totals_version, current_version):
            totals = reports.update_totals(clean.totals.read(), *changes)
        else:
            totals = reports.compute_stacked_totals(clean.read_version(current_version))
        # A concurrent export may commit the totals first.
        with suppress(FileExistsError):
            clean.store_totals(totals, current_version)
    return clean.totals.read()


def get_daily_totals(clean: CleanTable) -> DataFrame:
    """Return the clean table's totals and ``row_count`` per date, reusing the dashboard's stored aggregates."""
    return reports.unstack_totals(_refresh_totals(clean))["date"]


def publish_dashboard(
    warehouse: Warehouse,
    raw: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    run_time: datetime | None = None,
) -> None:
    """Overwrite the dashboard document. All sections share one set of aggregates of the stored clean table."""
    results = warehouse.anomaly_results.read()
    totals = reports.unstack_totals(_refresh_totals(warehouse.clean))
    metrics = combine_single_row_frames(
        raw.agg(count_sales(raw).alias("raw_count")),
        totals["date"].agg(
            total("row_count").alias("clean_count"),
            total("net_sales").alias("total_revenue"),
        ),
        compute_anomaly_kpis(results),
    )
    duplicate_count = (metrics.raw_count - metrics.clean_count).alias("dupes")
    summary = (
        cast_decimals_to_double(
            metrics.select(*metrics.columns[:2], duplicate_count, *metrics.columns[2:])
        )
        .first()
        .asDict()
    )

    sections = {
        "timeline": timeline(results),
        "store_data": reports.sales_by_store(totals["store_id"], stores),
        "cat_data": reports.sales_by_category(totals["product_id"], products),
        "region_data": reports.sales_by_region(totals["store_id"], stores),
        "monthly_data": reports.sales_by_month(totals["date"]),
    }
    write_document(
        warehouse.dashboard,
        {"generated_at": (run_time or utc_now()).isoformat(), **summary},
        sections,
    )
    log.info("Published %s: %s", warehouse.dashboard.path, summary)


def run_export(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    *,
    profile: RawProfile | None = None,
) -> None:
    """Publish the dashboard from the upstream stages' tables. Pass a ``profile`` to avoid scanning the raw table."""
    raw = profile.totals if profile else warehouse.raw.read()
    publish_dashboard(
        warehouse, raw, warehouse.stores.read(), warehouse.products.read(), run_time
    )


def read_dashboard(location: Location) -> DataFrame:
    """Read a published dashboard as one row per value, excluding ``generated_at``."""
    return read_flattened_document(location, _SECTIONS).filter(
        F.col("field") != "generated_at"
    )


def publish_store_dashboards(warehouse: Warehouse, totals: DataFrame) -> DataFrame:
    """Overwrite ``store_dashboards`` with one JSON document per store and return the written table.

    The output is JSON Lines, since one file per document would create millions of small files.
    """
    windowed_totals, comparison = compare_to_baseline(
        totals, trailing_window(["store_id"])
    )
    timeline_entry = F.struct(
        windowed_totals.sale_date.cast("string").alias("date"),
        windowed_totals.daily_sales.alias("sales"),
        comparison.baseline().alias("rolling"),
        F.zeroifnull(comparison.deviation()).alias("dev"),
        comparison.label().alias("type"),
    )
    documents = (
        windowed_totals.select("store_id", timeline_entry.alias("day"))
        .groupBy("store_id")
        .agg(
            F.sum("day.sales").alias("total_revenue"),
            F.count_if(F.col("day.type") == SPIKE).alias("spike_days"),
            F.count_if(F.col("day.type") == DROP).alias("drop_days"),
            F.sort_array(F.collect_list("day")).alias("timeline"),
        )
    )
    return warehouse.table("store_dashboards").replace(documents)
