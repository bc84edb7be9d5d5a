"""Skew-handling utilities for data in which one group may hold a large share of all rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.session import materialize

Transform = Callable[[DataFrame], DataFrame]

# A group is hot if its row count exceeds this session setting or the average rows per shuffle partition.
HOT_GROUP_ROWS_SETTING = "spark.tillwatch.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 1_000_000

# Session setting for the target number of rows per task when repartitioning non-hot groups.
TASK_ROWS_SETTING = "spark.tillwatch.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Lower bound on the rows-per-partition threshold; a task processes this few rows almost instantly.
_MIN_FAIR_SHARE = 10_000

# Minimum expected sample size for any group that could be hot.
_PROBE_ROWS = 100

# Maximum number of hot groups. Any group outside the top 10,000 holds less than 0.01% of the rows.
_MAX_HOT_GROUPS = 10_000

_MIN_SALTS = 16

# Caches the hot groups per input and key, so that jobs in the same session share one sampling scan.
_skew_probe_cache: dict[tuple, tuple[list[int], float]] = {}


def apply_per_group(
    rows: DataFrame,
    key: Sequence[str],
    transform: Transform,
    hot_transform: Transform | None = None,
) -> DataFrame:
    """Apply ``transform``, which must process each ``key`` group independently, with a single shuffle.

    Rows are partitioned by ``key`` once, and every window and aggregate whose keys include ``key``
    reuses that partitioning. Hot groups are passed to ``transform`` (or ``hot_transform``) without
    repartitioning, so that Spark can reduce them map-side before each of its own finer-grained shuffles.

    Group sizes are estimated by sampling the key columns. The estimate affects only the code path
    and the number of tasks; every row is processed and both paths give the same result.
    """
    key_hash = F.xxhash64(*key)
    hot_hashes, non_hot_row_count = _hot_fingerprints(
        rows.select(key_hash.alias("group"))
    )
    if not hot_hashes:
        return transform(_repartition_by_key(rows, key, non_hot_row_count))
    is_hot = key_hash.isin(hot_hashes)
    non_hot_result = transform(
        _repartition_by_key(rows.filter(~is_hot), key, non_hot_row_count)
    )
    return non_hot_result.unionByName((hot_transform or transform)(rows.filter(is_hot)))


def _repartition_by_key(
    rows: DataFrame, key: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by ``key`` so that memory per task does not grow with the input.

    By default, Spark sizes tasks by compressed shuffle bytes, but a row takes twenty times as much
    space in a hash table.
    """
    conf = rows.sparkSession.conf
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = row_count / int(conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if num_tasks <= 1:
        return rows.repartition(*key)
    return rows.repartition(cores * math.ceil(num_tasks / cores), *key)


def _hot_fingerprints(key_hashes: DataFrame) -> tuple[list[int], float]:
    """Return the key hashes of the hot groups and the estimated total row count of all other groups."""
    conf = key_hashes.sparkSession.conf
    max_rows = int(conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    cache_key = (
        key_hashes.semanticHash(),
        _estimated_bytes(key_hashes),
        max_rows,
        num_partitions,
    )
    if cache_key not in _skew_probe_cache:
        _skew_probe_cache[cache_key] = _probe(key_hashes, max_rows, num_partitions)
    return _skew_probe_cache[cache_key]


def _probe(
    key_hashes: DataFrame, max_rows: int, num_partitions: int
) -> tuple[list[int], float]:
    min_rows = min(max_rows, _MIN_FAIR_SHARE)
    fraction = min(1.0, _PROBE_ROWS / min_rows)
    sizes = (
        key_hashes.sample(fraction, seed=0)
        .rollup("group")
        .agg((F.count("*") / fraction).alias("rows"))
    )
    large_groups = dict(
        sizes.filter(sizes.rows > min_rows)
        .orderBy(F.desc("rows"))
        .limit(_MAX_HOT_GROUPS + 1)
        .collect()
    )
    total_rows = large_groups.pop(None, 0)
    hot_groups = {
        group: size
        for group, size in large_groups.items()
        if size > min(max_rows, total_rows / num_partitions)
    }
    return list(hot_groups), total_rows - sum(hot_groups.values())


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate of ``rows`` is within the session's broadcast threshold."""
    return (
        _estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def salt_count(rows: DataFrame, lookup: DataFrame) -> int:
    """Return one salt per shuffle partition, capped to keep the replicated lookup under 10% of the size of ``rows``.

    The result is never less than ``_MIN_SALTS``.
    """
    max_salts = _estimated_bytes(rows) // (10 * _estimated_bytes(lookup) + 1)
    return max(
        min(max_salts, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        _MIN_SALTS,
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a much smaller lookup that still grows with the data.

    A lookup within the broadcast threshold is broadcast. A larger one is joined on a salted key,
    which distributes each key's rows by their ``spread_by`` columns. Salting also gives the join its
    own shuffles, which adaptive query execution needs in order to split any remaining skewed partitions.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(key), how)
    num_salts = salt_count(rows, lookup)
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(num_salts)))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_rows.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``key``, treating null keys as equal. The result keeps the key columns of ``left``."""
    aliases = {name: f"_right_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


class OrderedSlices:
    """Ordered groups range-partitioned into similarly sized slices, so that a window over any group runs in parallel.

    A computation has two phases. First, the ``across`` window runs over ``summaries``, which has one
    row per group and slice. Then ``rows_with`` joins those results back to the rows, and the ``within``
    window runs over the rows of each slice. Rows that tie in ``order`` are in the same slice.
    """

    def __init__(
        self, rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
    ):
        # Materialized because Spark picks new range bounds every time it plans the query.
        self._rows = materialize(
            rows.repartitionByRange(*group, *order).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        self._key = ["_slice", *group]
        self.within = Window.partitionBy(*self._key).orderBy(*order)
        self.across = Window.partitionBy(*group).orderBy("_slice")

    def summaries(self, *aggregates: Column) -> DataFrame:
        return self._rows.groupBy(*self._key).agg(*aggregates)

    def rows_with(self, summaries: DataFrame, **carried: Column) -> DataFrame:
        """Join the ``carried`` columns computed on ``summaries`` to the rows. They are null for single-slice groups."""
        slice_count = F.count("*").over(_with_unbounded_frame(self.across))
        multi_slice_summaries = summaries.withColumns(
            {**carried, "_slices": slice_count}
        ).filter(F.col("_slices") > 1)
        # Only the first and last group of a slice can span multiple slices, which bounds the broadcast size.
        summary_lookup = F.broadcast(multi_slice_summaries.select(*self._key, *carried))
        rows = self._rows.repartitionById(
            max(self._rows.rdd.getNumPartitions(), 1), "_slice"
        )
        return join_null_safe(rows, summary_lookup, self._key, "left")


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_sums(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add running sums over groups of any size.

    For each named measure this adds ``<name>_before``, its sum over the group's rows that come
    strictly earlier in ``order``, and ``<name>_total``, its sum over the whole group.
    """
    slices = OrderedSlices(rows, group, order)
    peer_window = slices.within.rangeBetween(Window.currentRow, Window.currentRow)
    other_slice_sums, local_sums = {}, {}
    for name, value in measures.items():
        other_slice_sums[f"{name}_before"] = F.sum(name).over(slices.across) - F.col(
            name
        )
        other_slice_sums[f"{name}_total"] = F.sum(name).over(
            _with_unbounded_frame(slices.across)
        ) - F.col(name)
        local_sums[f"{name}_before"] = F.sum(value).over(slices.within) - F.sum(
            value
        ).over(peer_window)
        local_sums[f"{name}_total"] = F.sum(value).over(
            _with_unbounded_frame(slices.within)
        )

    subtotals = slices.summaries(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    sum_columns = [
        (F.zeroifnull(name) + local_sum).alias(name)
        for name, local_sum in local_sums.items()
    ]
    return slices.rows_with(subtotals, **other_slice_sums).select(
        *rows.columns, *sum_columns
    )
