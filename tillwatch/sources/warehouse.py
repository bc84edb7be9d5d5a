"""Versioned warehouse tables: plain Parquet folders with atomic commits.

Spark's overwrite mode empties its target before it writes, so a failed load would destroy the last
good table. Here every write goes to a new folder. A small JSON manifest, written last, then lists the
folders that make up the table::

    <table>/<version>-<write id>/[month_start=2024-03-01/[is_patch=true/]]part-*.parquet
    <table>/_versions/0000000042.json

A table expects one writer at a time. Publishing deletes nothing, so concurrent reads are safe.
"""

import json
import logging
import re
import uuid
from collections.abc import Collection
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.dates import month_start, is_in_dates
from tillwatch.operators.dedup import get_latest_versions
from tillwatch.operators.skew import join_null_safe
from tillwatch.schemas import SALE_KEY
from tillwatch.session import (
    temporary_conf_default,
    create_literal_df,
    new_scratch_path,
    utc_now,
)
from tillwatch.sources.files import Location

log = logging.getLogger(__name__)

# A month partition is identified by its first day. None is the partition for rows with a null date.
Month = date | None

# Incrementally updated tables, mapped to the date column used to partition them by month.
_PARTITION_DATE_COLUMNS = {
    "fact_daily_sales": "date",
    "held_deliveries": "delivery_date",
    "store_day_totals": "sale_date",
    "open_store_alerts": "sale_date",
    "region_daily_sales": "sale_date",
    "predicted_causes": "sale_date",
    "load_marks": "window_start",
    "hourly_load_quality": "window_start",
    "upload_sessions": "session_end",
}

# The tables that are not stored as Parquet.
_FORMATS = {"store_dashboards": "json"}

# Old versions are retained for active readers, which multiplies storage costs and makes compression worthwhile.
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
}

_MONTH_COLUMN = "month_start"
PATCH_COLUMN = "is_patch"
_COMPACTED_SUFFIX = "-compacted"
_TOTALS = "_totals"
_SMALL_FILE_BYTES = 32 << 20

# Maximum concurrent file writers per task. Beyond this, a task falls back to sorting its rows and may spill.
_MAX_OPEN_FILES = 24


class BatchId(NamedTuple):
    """Idempotency key for a write. A writer's batch numbers increase monotonically within one ``series``."""

    writer: str
    number: int = 0
    series: str = ""


class LostCheckpointError(RuntimeError):
    """A writer's batch numbering has restarted, so retries can no longer be distinguished from new batches."""


def get_distinct_months(days: Collection[date | None]) -> set[Month]:
    return {day and day.replace(day=1) for day in days}


def _parse_partition_month(folder: str) -> Month:
    month_match = re.search(rf"{_MONTH_COLUMN}=([\d-]+)", folder)
    return month_match and date.fromisoformat(month_match[1])


def _filter_patch_partitions(folders: Collection[str]) -> list[str]:
    return [folder for folder in folders if folder.endswith(f"{PATCH_COLUMN}=true")]


class Table:
    """A versioned table, partitioned by the month of the ``dated_by`` column if one is given."""

    def __init__(
        self,
        location: Location,
        dated_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = location.spark
        self.location = location
        self.dated_by = dated_by
        self.file_format = file_format
        self._versions = location / "_versions"
        self._version: dict | None = None
        self._written_here: set[str] = set()

    def version(self) -> int:
        """Return the current version number, or 0 if the table has never been published."""
        return self._current()["number"]

    def version_at(self, timestamp: datetime) -> int:
        """Return the version number as of a UTC timestamp, or the first version if none existed yet."""
        return self._versions_since(timestamp)[-1]["number"]

    def exists(self) -> bool:
        return self.version() > 0

    def folders(self, months: Collection[Month] | None = None) -> list[str]:
        """Return the current version's folders, relative to ``location``."""
        return [
            folder
            for folder in self._current()["folders"]
            if months is None or _parse_partition_month(folder) in months
        ]

    def months(self) -> set[Month]:
        return set(map(_parse_partition_month, self.folders()))

    def holds(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has already been committed."""
        last_number, series = self._current()["batches"].get(
            batch.writer, (-1, batch.series)
        )
        if series != batch.series:
            raise LostCheckpointError(
                f"{batch.writer} wrote to {self.location.path} from a checkpoint that is gone."
            )
        return last_number >= batch.number

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the current version. If ``months`` is given, prune other partitions without listing their files."""
        return self.read_folders(self.folders(months))

    def row_count(self) -> int:
        """Count the published rows, using Parquet footer metadata where possible."""
        # Aggregate pushdown requires the DataSource V2 reader.
        with (
            temporary_conf_default(
                self.spark,
                "spark.sql.sources.useV1SourceList",
                "avro,csv,json,kafka,orc,text",
            ),
            temporary_conf_default(
                self.spark, "spark.sql.parquet.aggregatePushdown", "true"
            ),
        ):
            return self.read().count()

    def read_days(self, days: set[date | None]) -> DataFrame:
        return self.read(get_distinct_months(days)).filter(
            is_in_dates(self._day(), days)
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read all rows in ``folders`` using the current schema."""
        if not self.exists():
            raise FileNotFoundError(
                f"No table has been published at {self.location.path}"
            )
        schema = StructType.fromJson(self._version["schema"])
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.load(
            [(self.location / folder).path for folder in folders],
            self.file_format,
            schema,
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        self._publish(df, replaced=self.months())
        return self.read()

    def replace_months(
        self, df: DataFrame, months: Collection[Month], batch: BatchId | None = None
    ) -> None:
        """Drop the partitions for ``months`` and add ``df`` in one atomic commit."""
        self._publish(df, replaced=months, batch=batch)

    def replace_days(self, df: DataFrame, days: set[date | None]) -> None:
        """Atomically overwrite ``days`` with ``df``. Other rows in the same months are copied without a shuffle."""
        months = get_distinct_months(days)
        if months & self.months():
            df = df.unionByName(
                self.read(months).filter(~is_in_dates(self._day(), days))
            )
        self._publish(df, replaced=months)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append ``df``. An already committed ``batch`` is skipped, which makes retries idempotent."""
        self._publish(df, replaced=(), batch=batch)

    def compact(self) -> set[Month]:
        """Compact the partitions fragmented across multiple folders or small files, and return their months."""
        if fragmented_months := {
            month for month in self.months() if self._is_scattered(month)
        }:
            df = self._with_month(self.read(fragmented_months))
            rebalanced = (
                df.hint("rebalance", _MONTH_COLUMN)
                if self.dated_by
                else df.hint("rebalance")
            )
            self._publish(
                rebalanced, replaced=fragmented_months, suffix=_COMPACTED_SUFFIX
            )
        return fragmented_months

    def expired_folders(self, replaced_before: datetime) -> dict[str, int]:
        """Return the size in bytes of each folder replaced before a UTC cutoff or orphaned by an interrupted write."""
        in_use = self._folders_since(replaced_before)
        pending_prefix = f"{self.version() + 1:010d}-"
        write_folders = [
            name
            for name in self.location.names()
            if not name.startswith(("_", ".", pending_prefix))
        ]
        expired = [
            folder
            for parent in write_folders
            for folder in self._leaf_folders(parent)
            if folder not in in_use
        ]
        return {
            folder: size
            for folder in expired
            if (size := (self.location / folder).size())
        }

    def free_own_copies(self, replaced_before: datetime) -> dict[str, int]:
        """Delete the expired folders written by this instance and return the bytes freed per folder.

        Folders from other runs are never deleted; ``expired_folders`` lists them for external cleanup tools.
        """
        expired = sorted(self._written_here - self._folders_since(replaced_before))
        bytes_by_folder = {
            folder: (self.location / folder).size() for folder in expired
        }
        for folder in expired:
            (self.location / folder).remove()
            self._written_here.remove(folder)
        return bytes_by_folder

    def _day(self) -> Column:
        return F.col(self.dated_by).cast("date")

    def _version_file(self, version: int) -> Location:
        return self._versions / f"{version:010d}.json"

    def _current(self) -> dict:
        """Return the latest manifest. Manifests are listed once; later calls only probe for newer versions."""
        if self._version is None:
            names = [name for name in self._versions.names() if name.endswith(".json")]
            empty_manifest = {"number": 0, "folders": [], "batches": {}}
            self._version = (
                json.loads((self._versions / names[-1]).read_text())
                if names
                else empty_manifest
            )
        while (next_file := self._version_file(self._version["number"] + 1)).exists():
            self._version = json.loads(next_file.read_text())
        return self._version

    def _versions_since(self, timestamp: datetime) -> list[dict]:
        """Return the manifests from the latest back to the one that was current at ``timestamp``."""
        manifests = [self._current()]
        while (
            manifests[-1]["number"] > 1
            and datetime.fromisoformat(manifests[-1]["published_at"]) >= timestamp
        ):
            manifests.append(
                json.loads(self._version_file(manifests[-1]["number"] - 1).read_text())
            )
        return manifests

    def _folders_since(self, timestamp: datetime) -> set[str]:
        return {
            folder
            for manifest in self._versions_since(timestamp)
            for folder in manifest["folders"]
        }

    def _is_scattered(self, month: Month) -> bool:
        folder, *other_folders = self.folders({month})
        if other_folders or _COMPACTED_SUFFIX in folder:
            return bool(other_folders)
        file_count = sum(
            name.startswith("part-") for name in (self.location / folder).names()
        )
        return (self.location / folder).size() < (file_count - 1) * _SMALL_FILE_BYTES

    def _leaf_folders(self, folder: str, depth: int = 2) -> list[str]:
        partitions = (
            [f"{folder}/{name}" for name in (self.location / folder).names("*=*")]
            if depth
            else []
        )
        return [
            leaf
            for partition in partitions
            for leaf in self._leaf_folders(partition, depth - 1)
        ] or [folder]

    def _with_month(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_MONTH_COLUMN, month_start(self._day()))
            if self.dated_by
            else df
        )

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        df = self._with_month(df)
        partition_cols = [
            name for name in (_MONTH_COLUMN, PATCH_COLUMN) if name in df.columns
        ]
        writer = df.write.partitionBy(partition_cols).options(
            **_WRITE_OPTIONS.get(self.file_format, {})
        )
        try:
            with temporary_conf_default(
                df.sparkSession,
                "spark.sql.maxConcurrentOutputFileWriters",
                _MAX_OPEN_FILES,
            ):
                writer.save((self.location / folder).path, self.file_format)
        except Exception:
            (self.location / folder).remove()
            raise
        return [
            leaf
            for leaf in self._leaf_folders(folder, len(partition_cols))
            if leaf.count("/") == len(partition_cols)
        ]

    def _publish(
        self,
        df: DataFrame,
        replaced: Collection[Month],
        batch: BatchId | None = None,
        suffix="",
    ) -> None:
        if batch and self.holds(batch):
            return
        previous = self._current()
        version = previous["number"] + 1
        new_folders = self._write(df, f"{version:010d}-{uuid.uuid4().hex}{suffix}")
        manifest = {
            "number": version,
            "published_at": utc_now().isoformat(),
            "schema": df.drop(_MONTH_COLUMN, PATCH_COLUMN).schema.jsonValue(),
            "folders": [
                folder
                for folder in previous["folders"]
                if _parse_partition_month(folder) not in replaced
            ]
            + new_folders,
            "batches": previous["batches"]
            | ({batch.writer: (batch.number, batch.series)} if batch else {}),
        }
        self._version_file(version).write_text(json.dumps(manifest), overwrite=False)
        self._written_here.update(new_folders)


class CleanTable(Table):
    """The merge-on-read clean fact table. Rows flagged ``is_patch`` supersede older rows with the same sale key.

    A merge therefore writes only changed rows. Until ``compact`` applies the patches, reading a patched
    month requires an anti-join, which is a broadcast join as long as the patches are small.

    ``totals`` holds the dashboard aggregates. It is stored under this table's folder and shares its retention.
    """

    def __init__(
        self,
        location: Location,
        dated_by: str | None = None,
        file_format: str = "parquet",
    ):
        super().__init__(location, dated_by, file_format)
        self.totals = Table(location / _TOTALS)

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        return self._visible(self.folders(months))

    def read_version(self, version: int) -> DataFrame:
        """Read the table snapshot at ``version``."""
        return self._visible(self._folders_at(version))

    def summed_version(self) -> int:
        """Return the version that ``totals`` was computed from, or 0 if there is none."""
        return self.totals._current()["batches"].get(_TOTALS, (0,))[0]

    def store_totals(self, totals: DataFrame, version: int) -> None:
        """Publish ``totals`` for ``version``, unless totals for that or a later version already exist."""
        self.totals._publish(
            totals, replaced=self.totals.months(), batch=BatchId(_TOTALS, version)
        )

    def changes(
        self, start_version: int, end_version: int
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows added and superseded by merges between two versions, or None if any month was rewritten."""
        start_folders = set(self._folders_at(start_version))
        end_folders = set(self._folders_at(end_version))
        if not start_folders <= end_folders:
            return None
        added_folders = sorted(end_folders - start_folders)
        patch_folders = _filter_patch_partitions(added_folders)
        patched_months = set(map(_parse_partition_month, patch_folders))
        base_df = self._visible(
            [
                folder
                for folder in sorted(start_folders)
                if _parse_partition_month(folder) in patched_months
            ]
        )
        patch_keys = self.read_folders(patch_folders).select(*SALE_KEY)
        return self._visible(added_folders), join_null_safe(
            base_df, patch_keys, SALE_KEY, "left_semi"
        )

    def expired_folders(self, replaced_before: datetime) -> dict[str, int]:
        return super().expired_folders(replaced_before) | self._of_totals(
            self.totals.expired_folders(replaced_before)
        )

    def free_own_copies(self, replaced_before: datetime) -> dict[str, int]:
        return super().free_own_copies(replaced_before) | self._of_totals(
            self.totals.free_own_copies(replaced_before)
        )

    @staticmethod
    def _of_totals(sizes: dict[str, int]) -> dict[str, int]:
        return {f"{_TOTALS}/{folder}": size for folder, size in sizes.items()}

    def _folders_at(self, version: int) -> list[str]:
        return (
            json.loads(self._version_file(version).read_text())["folders"]
            if version
            else []
        )

    def _visible(self, folders: Collection[str]) -> DataFrame:
        patch_folders = _filter_patch_partitions(folders)
        if not patch_folders:
            return self.read_folders(folders)
        patched_months = set(map(_parse_partition_month, patch_folders))
        unpatched_folders = [
            folder
            for folder in folders
            if _parse_partition_month(folder) not in patched_months
        ]
        base_df = self.read_folders(
            [
                folder
                for folder in folders
                if folder not in (*patch_folders, *unpatched_folders)
            ]
        )
        patch_df = self.read_folders(patch_folders)
        unchanged_df = join_null_safe(
            base_df, patch_df.select(*SALE_KEY), SALE_KEY, "left_anti"
        )
        return unchanged_df.union(get_latest_versions(patch_df)).union(
            self.read_folders(unpatched_folders)
        )


class Warehouse:
    """The tables and documents under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.clean = CleanTable(self.root / "fact_daily_sales_clean", dated_by="date")
        self._tables: dict[str, Table] = {"fact_daily_sales_clean": self.clean}
        self.calendar = self.table("dim_date")
        self.stores = self.table("dim_store")
        self.products = self.table("dim_product")
        self.raw = self.table("fact_daily_sales")
        self.anomaly_results = self.table("anomaly_results")
        self.load_log = self.table("data_load_log")
        self.dashboard = self.root / "dashboard_data.json"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse in the cluster's shared folder."""
        return cls.at(spark, None)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at ``root``, or a scratch warehouse if none is given, and log its path."""
        warehouse = cls(spark, root or new_scratch_path(spark))
        log.info("Storing tables in %s", warehouse.root.path)
        return warehouse

    def table(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(
                self.root / name,
                _PARTITION_DATE_COLUMNS.get(name),
                _FORMATS.get(name, "parquet"),
            )
        return self._tables[name]

    def published(self) -> dict[str, Table]:
        """Return all published tables by name, including those written by other runs."""
        names = [name for name in self.root.names() if name.isidentifier()]
        return {name: self.table(name) for name in names if self.table(name).exists()}

    def register_views(self) -> None:
        """Register a temporary view for each published table, pinned to its current version."""
        for name, table in self.published().items():
            table.read().createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the published tables."""
        self.register_views()
        return self.spark.sql(query)

    def free_own_copies(self, replaced_before: datetime) -> int:
        """Call ``Table.free_own_copies`` on every table and return the total bytes freed."""
        freed_bytes = sum(
            sum(table.free_own_copies(replaced_before).values())
            for table in self._tables.values()
        )
        if freed_bytes:
            log.info(
                "Freed %d bytes that were replaced before %s",
                freed_bytes,
                replaced_before,
            )
        return freed_bytes
