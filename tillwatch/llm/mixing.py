"""Mix sources to target weights by upsampling or downsampling their documents.

``plan_mix`` computes a sampling rate for each source without reading any text. ``apply_mix`` then emits
each document ``floor(rate)`` times, plus once more if a seeded hash of its id is below the fractional
part of the rate. Sampling is deterministic, so reruns and task retries produce the same mix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import WORD_PATTERN, materialize, text_or_empty, uniform_hash
from tillwatch.operators.skew import join_lookup, join_null_safe, with_running_sums


def word_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and the word count as ``size`` for each row. Null text has size zero."""
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return materialize(docs.select("doc_id", "source", size.alias("size")))


def cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, ordered by name with nulls last."""
    ranked = with_running_sums(
        sizes.select("source").distinct(),
        [],
        [F.asc_nulls_last("source")],
        sources=F.lit(1),
    )
    cycle_index = (F.col("sources_before") % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[cycle_index].alias("weight"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_repeats: float = 4.0,
    seeds: Sequence[int] = range(16),
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute the ``source_size``, ``target``, ``rate`` and ``seed`` for each ``source``.

    ``sizes`` has a ``doc_id``, ``source`` and ``size`` per document, in any token unit. A budget of
    ``total_share`` times the total size is allocated in proportion to ``weights``. Each target is capped
    at ``max_repeats`` times its source size. The excess is redistributed to the other sources by weight,
    or dropped once all sources are capped.

    Each source uses the first of ``seeds`` whose sampled size is within ``tolerance`` of its target, falling
    back to the closest. The first seed suffices for large sources, but small ones would often be off by 10%.

    A null source is treated as a regular source. Sources with no positive weight or no words get a rate
    of zero. Duplicate weights are summed, and duplicate documents are counted each time.
    """
    totals = sizes.groupBy("source").agg(
        F.zeroifnull(F.sum("size")).alias("source_size")
    )
    weighted = join_null_safe(
        totals,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    )
    rates = materialize(_with_targets(weighted, total_share, max_repeats))

    seed_trials = _with_source_plan(
        sizes.select("doc_id", "source", "size"), rates
    ).withColumn("seed", F.explode(F.lit(list(seeds))))
    sampled_sizes = seed_trials.groupBy(*rates.columns, "seed").agg(
        F.sum(F.col("size") * _copy_count()).alias("taken")
    )
    clamped_error = F.greatest(
        F.abs(F.col("taken") - F.col("target")), tolerance * F.col("target")
    )
    sort_key = F.struct(
        clamped_error, F.array_position(F.lit(list(seeds)), F.col("seed"))
    )
    return materialize(
        sampled_sizes.groupBy(*rates.columns).agg(
            F.min_by("seed", sort_key).alias("seed")
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample ``docs`` at the per-source rates in ``plan``, preserving all columns.

    Rows whose source is missing from the plan are dropped. Rows with the same ``doc_id``, including null,
    share one sampling draw. Texts are not shuffled unless the plan is too large to broadcast.
    """
    docs_with_plan = _with_source_plan(
        docs.select("doc_id", "source", F.struct("*").alias("document")), plan
    )
    return docs_with_plan.select(
        "document", F.explode(F.array_repeat(F.lit(0), _copy_count()))
    ).select("document.*")


def build_mix_report(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``sizes`` with its source's plan, number of ``copies`` and sampled size (``taken``).

    Duplicate rows are reported separately with their own copy counts, so no row exceeds the planned repeats.
    """
    key_cols = ["doc_id", "source", "size"]
    doc_sizes = sizes.select(*key_cols)
    copy_counts = materialize(
        apply_mix(doc_sizes.distinct(), plan)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("copies"))
    )
    report = _with_source_plan(
        join_null_safe(doc_sizes, copy_counts, key_cols, "left").fillna(0, "copies"),
        plan,
    )
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        "source",
        "rate",
        "copies",
    )


def _with_targets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Compute each source's target and rate by weighted water-filling, capped at its capacity.

    Sources saturate in order of capacity / weight. Assuming any prefix of that order is saturated gives
    a lower bound on the level (target per unit of weight), so the true level is the maximum over prefixes.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.when(weight > 0, float(max_repeats) * F.col("source_size")).otherwise(
        0.0
    )
    sources = sources.withColumns(
        {
            "weight": weight,
            "capacity": capacity,
            "full_at": F.try_divide(capacity, weight),
        }
    )
    sum_cols = {name: F.col(name) for name in ("source_size", "capacity", "weight")}
    running_sums = with_running_sums(sources, [], ["full_at"], **sum_cols)
    remaining_budget = total_share * F.col("source_size_total") - F.col(
        "capacity_before"
    )
    level = running_sums.agg(
        F.max(
            F.try_divide(
                remaining_budget, F.col("weight_total") - F.col("weight_before")
            )
        )
    ).first()[0]
    target = F.least("capacity", (level or 0.0) * F.col("weight"))
    rate = F.zeroifnull(F.try_divide(target, "source_size"))
    return running_sums.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _with_source_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    # Null struct fields compare equal, so a struct join key lets a null source match its plan.
    join_key = F.struct("source")
    lookup = plan.withColumn("key", join_key).drop("source")
    return join_lookup(
        df.withColumn("key", join_key), lookup, ["key"], spread_by=["doc_id"]
    ).drop("key")


def _copy_count() -> Column:
    uniform = uniform_hash("seed", F.col("doc_id").cast("long"))
    base_copies = F.floor("rate")
    return (base_copies + (uniform < F.col("rate") - base_copies).cast("int")).cast(
        "int"
    )
