"""Conform store and product dimensions so that joins do not drop, double-count or split revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.skew import join_lookup


def find_canonical_spellings(dimension: DataFrame, label: str) -> DataFrame:
    """Return each ``spelling`` of ``label`` with its row count (``listings``) and canonical ``usual_spelling``.

    The canonical spelling is the most frequent variant by case or surrounding spaces; the lowest wins ties.
    """
    grouped = dimension.filter(F.isnotnull(label)).groupBy(
        F.col(label).alias("spelling")
    )
    frequency_window = Window.partitionBy(F.lower(F.trim("spelling"))).orderBy(
        F.desc("listings"), "spelling"
    )
    spellings = grouped.agg(F.count("*").alias("listings"))
    return spellings.withColumn(
        "usual_spelling", F.first("spelling").over(frequency_window)
    )


def conform_dimension(
    dimension: DataFrame, key: str, label: str, referenced_keys: DataFrame
) -> DataFrame:
    """Return one row per non-null id in ``dimension`` or in ``referenced_keys``, which must have unique ids.

    Each id gets its most frequent canonical spelling (the lowest on a tie) and takes its other attributes
    from one row with that spelling. The columns of both inputs are followed by ``listed_rows`` and
    ``repair``: ADDED if missing from the dimension, MERGED if duplicated, otherwise RESPELLED or NONE.
    """
    spellings = find_canonical_spellings(dimension, label).select(
        F.col("spelling").alias(label), "usual_spelling"
    )
    with_canonical = join_lookup(
        dimension.filter(F.isnotnull(key)), spellings, [label], "left", spread_by=[key]
    )
    attributes = [name for name in dimension.columns if name != key]
    per_label = with_canonical.groupBy(key, "usual_spelling").agg(
        F.count("*").alias("listed_rows"), F.max(F.struct(*attributes)).alias("listing")
    )
    sort_key = F.struct(
        F.isnull("usual_spelling"), -F.col("listed_rows"), "usual_spelling", "listing"
    )
    members = per_label.groupBy(key).agg(
        F.min(sort_key).alias("chosen"), F.sum("listed_rows").alias("listed_rows")
    )

    record = F.col("chosen.listing")
    canonical = F.col("chosen.usual_spelling")
    row_count = F.zeroifnull("listed_rows")
    repair = F.when(row_count == 0, "ADDED").when(row_count > 1, "MERGED")
    repair = repair.when(record[label] != canonical, "RESPELLED").otherwise("NONE")
    values = (
        {key: F.col(key)}
        | {name: record[name] for name in attributes}
        | {label: canonical}
    )
    return members.join(referenced_keys.filter(F.isnotnull(key)), key, "full").select(
        *(values[name].alias(name) for name in dimension.columns),
        *(name for name in referenced_keys.columns if name != key),
        row_count.alias("listed_rows"),
        repair.alias("repair"),
    )
