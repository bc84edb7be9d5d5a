"""Deduplicate raw sales, which may contain multiple versions of each sale."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import rounded_ratio, total
from tillwatch.operators.skew import Transform, fits_broadcast, apply_per_group
from tillwatch.schemas import FACT_COLUMNS, SALE_KEY, VERSION_ORDER
from tillwatch.session import materialize

# Bits of each key hash used to detect duplicates, and the maximum bits used to index a Bloom filter word.
_MARK_BITS, _WORD_BITS = 40, 20

# Each key sets one bit of its word per filter layer. At this load the false positive rate is about 1 in 750.
_LAYERS, _KEYS_PER_WORD = 8, 32

# Maximum number of incoming keys for which a Bloom filter is worth building.
FILTER_KEYS = 8 << _WORD_BITS


def first_per_group(
    rows: DataFrame, group: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, sorted by ``order``.

    Spark also applies the ``row_number`` filter before the shuffle, so each task emits one
    row per group regardless of how many it reads.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def latest_first_order(rows: DataFrame) -> list[Column]:
    """Return latest-first sort expressions for the ``VERSION_ORDER`` columns present in ``rows``."""
    return [F.desc_nulls_last(name) for name in VERSION_ORDER if name in rows.columns]


def get_latest_versions(
    fact: DataFrame, *, null_load_time_wins: bool = False
) -> DataFrame:
    """Deduplicate the fact table, keeping the full latest row of each sale. Key comparison is null-safe.

    Load time ties are broken by the greatest measures, so the result never depends on row order. A
    version with a null load time is treated as the oldest unless ``null_load_time_wins`` is set.
    """
    nulls_first = [F.col("load_timestamp").isNotNull()] if null_load_time_wins else []
    return first_per_group(
        fact.select(*FACT_COLUMNS), SALE_KEY, nulls_first + latest_first_order(fact)
    )


def select_dedup_columns(fact: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Select only the columns needed to deduplicate ``measures``; later tie-breakers cannot change their values."""
    prefix_length = max(VERSION_ORDER.index(name) for name in measures) + 1
    return fact.select(*SALE_KEY, *VERSION_ORDER[:prefix_length])


def get_latest_measures(
    fact: DataFrame, *measures: str, together: Sequence[str] = ()
) -> DataFrame:
    """Return each sale's key and latest ``measures``, scanning and shuffling only the required columns.

    Sales that share the key columns in ``together`` are co-located in one partition. A downstream sum
    per store or product is then fully aggregated before its shuffle, regardless of cardinality.
    """

    def deduplicate(versions: DataFrame) -> DataFrame:
        return first_per_group(versions, SALE_KEY, latest_first_order(versions)).select(
            *SALE_KEY, *measures
        )

    versions = select_dedup_columns(fact, measures)
    return (
        apply_per_group(versions, together, deduplicate)
        if together
        else deduplicate(versions)
    )


def dedup_and_apply_per_group(
    fact: DataFrame, key: Sequence[str], measures: Sequence[str], transform: Transform
) -> DataFrame:
    """Run ``transform(get_latest_measures(fact, *measures))`` in one shuffle, grouped by part of the sale key."""
    sort_key = [*key, *(name for name in SALE_KEY if name not in key)]

    def dedup_and_transform(versions: DataFrame) -> DataFrame:
        clean = first_per_group(versions, sort_key, latest_first_order(versions))
        return transform(clean.select(*SALE_KEY, *measures))

    return apply_per_group(
        select_dedup_columns(fact, measures), key, dedup_and_transform
    )


def sale_key_hash(seed: int = 0) -> Column:
    """Hash the sale key to 64 bits. Hashing skips nulls, so null flags distinguish (1, null) from (null, 1)."""
    return F.xxhash64(F.lit(seed), *SALE_KEY, *(F.isnull(name) for name in SALE_KEY))


def split_duplicate_candidates(
    versions: DataFrame, duplicate_keys: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with guaranteed unique keys and duplicate candidates, keeping a sale's versions together.

    Only a short hash of each key is shuffled. Hashes that occur more than once go into a broadcast
    Bloom filter. A false positive only adds a unique row to the candidates.
    ``versions`` is scanned several times and must be deterministic.

    Passing ``duplicate_keys`` skips the key count. It must contain every duplicate key, with matching types.
    """
    if duplicate_keys is not None:
        return _split_by_bloom_filter(versions, _with_short_hash(duplicate_keys))
    counts = apply_per_group(
        _with_short_hash(versions).select("_mark"),
        ["_mark"],
        lambda df: df.groupBy("_mark").count(),
    )
    return _split_by_bloom_filter(
        versions, materialize(counts.filter(F.col("count") > 1).select("_mark"))
    )


def find_merge_candidates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return existing rows that match an incoming key, plus a few false positives, without shuffling them."""
    keys = incoming.select(
        *(
            F.col(name).try_cast(existing.schema[name].dataType).alias(name)
            for name in SALE_KEY
        )
    )
    return _split_by_bloom_filter(existing, _with_short_hash(keys))[1]


def _with_short_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "_mark", F.shiftrightunsigned(sale_key_hash(), 64 - _MARK_BITS)
    )


def _split_by_bloom_filter(
    rows: DataFrame, key_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key is definitely not in ``key_hashes`` and possible matches.

    The filter grows with ``key_hashes`` to keep the false positive rate stable. To bound the broadcast size,
    it is capped at 64 MiB, or 33 million keys; beyond that the false positive rate rises.
    """
    word_index = F.col("_mark") % min(
        key_hashes.count() // _KEYS_PER_WORD + 1, 1 << _WORD_BITS
    )
    positions = [
        F.shiftright(F.xxhash64("_mark"), 6 * layer).bitwiseAND(63).cast("int")
        for layer in range(_LAYERS)
    ]
    masks = {
        f"_layer_{layer}": _bit_mask(position)
        for layer, position in enumerate(positions)
    }
    # Hashes are much narrower than filter words, so shuffle them before any partial aggregation.
    partitioned = key_hashes.select("_mark").repartition(word_index)
    words = partitioned.groupBy(word_index.alias("_word")).agg(
        *(F.bit_or(mask).alias(name) for name, mask in masks.items())
    )
    joined = _with_short_hash(rows).join(
        F.broadcast(materialize(words)), word_index == F.col("_word"), "left"
    )
    might_contain = reduce(
        and_,
        (F.col(name).bitwiseAND(mask).eqNullSafe(mask) for name, mask in masks.items()),
    )
    return joined.filter(~might_contain).select(rows.columns), joined.filter(
        might_contain
    ).select(rows.columns)


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def drop_superseded_versions(
    fact: DataFrame, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Apply ``get_latest_versions`` to a stored table, shuffling only duplicate candidates if it is large."""
    if fits_broadcast(fact):
        return get_latest_versions(fact)
    unique_rows, candidates = split_duplicate_candidates(
        fact.select(*FACT_COLUMNS), duplicate_keys
    )
    return unique_rows.unionByName(get_latest_versions(candidates))


def count_sales(sales: DataFrame) -> Column:
    """Return an aggregate that counts rows, or sums ``row_count`` if ``sales`` is pre-aggregated."""
    return total("row_count") if "row_count" in sales.columns else F.count("*")


def summarize_rows_and_revenue(sales: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``total_revenue``, from row-level or pre-aggregated sales."""
    return sales.agg(
        count_sales(sales).alias("row_count"), total("net_sales").alias("total_revenue")
    )


def compute_raw_and_clean_totals(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Return one row with ``raw_count``, ``raw_revenue``, ``clean_count`` and ``clean_revenue``."""
    raw_totals = summarize_rows_and_revenue(raw).toDF("raw_count", "raw_revenue")
    clean_totals = summarize_rows_and_revenue(clean).toDF(
        "clean_count", "clean_revenue"
    )
    return combine_single_row_frames(raw_totals, clean_totals)


def combine_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def reconcile(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Return RAW and CLEAN summary rows with the duplicate count and the resulting revenue inflation."""

    def build_summary_row(source: str, rows: Column, revenue: Column) -> Column:
        inflation = rounded_ratio(
            (revenue - totals.clean_revenue) * 10_000,
            totals.clean_revenue * 100,
            places=2,
        )
        return F.struct(
            F.lit(source).alias("source"),
            rows.alias("row_count"),
            revenue.alias("total_revenue"),
            (rows - totals.clean_count).alias("dupes"),
            inflation.alias("inflation_pct"),
        )

    totals = compute_raw_and_clean_totals(raw, clean)
    raw_summary = build_summary_row("RAW", totals.raw_count, totals.raw_revenue)
    clean_summary = build_summary_row("CLEAN", totals.clean_count, totals.clean_revenue)
    return totals.select(F.inline(F.array(raw_summary, clean_summary)))
