"""Deterministic partitioning and ordering of training data, because MLlib's seeded sampling depends on row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.session import materialize

ROWS_PER_PARTITION = 50_000


def repartition_deterministically(
    df: DataFrame, unique_key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort ``df`` by ``unique_key`` so that partitioning and row order depend only on the data."""
    num_partitions = row_count // ROWS_PER_PARTITION + 1
    return materialize(
        df.repartition(num_partitions, *unique_key).sortWithinPartitions(*unique_key)
    )
