"""Quality rules: reject documents whose text statistics are outliers for their language and source.

Each group is modelled with the outlier-robust minimum covariance determinant (MCD) estimator (Rousseeuw
and Van Driessen, 1999). Only built-in DataFrame and SQL functions are used. The text is scanned
once; fitting uses a few numeric features per document, which are partially aggregated before each shuffle.
"""

import math
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.frames import WORD_PATTERN, materialize, text_or_empty
from tillwatch.operators.skew import join_lookup

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Maps each feature expression, transformed to be roughly symmetric, to its minimum standard deviation.
# This floor keeps the covariance invertible when most documents share a value, such as zero symbols.
_FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}
_FEATURE_INDICES = range(len(_FEATURES))
_FEATURE_INDEX_PAIRS = [
    (i, j) for i in _FEATURE_INDICES for j in _FEATURE_INDICES if i <= j
]

# Group size at which the variance floor is doubled, since small samples give unreliable variance estimates.
_SMALL_GROUP_THRESHOLD = 10

# Documents are ranked by log-scale distance bins, each about 3% wider than the previous one.
_BINS_PER_LOG_UNIT = 32


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the counts below for each row (all zero for null or empty text).

    ``n_words`` and ``word_chars``: words and their total length. ``n_symbols`` and ``n_capitals``:
    characters in ``#*$%&|<>`` and uppercase letters. ``n_lines``: lines containing a word, of which
    ``n_dup_lines`` duplicate an earlier line. ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = docs.select(
        "doc_id", "lang", "source", text_or_empty().alias("text")
    ).withColumns(
        {"words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), "lines": lines}
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _evaluate_once(F.col("words"), _count_repeated_words),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
    }
    return tokenized.select(
        "doc_id",
        "lang",
        "source",
        *(col.cast("long").alias(name) for name, col in counts.items()),
    )


def apply_quality_rules(
    docs: DataFrame,
    *,
    min_words: int = 10,
    max_repeat_pct: int = 20,
    support: float = 0.7,
    significance: float = 1e-6,
) -> DataFrame:
    """Return ``compute_text_statistics`` plus ``base_failed``, the Mahalanobis ``distance`` and a ``kept`` flag.

    A document fails the base rules and gets a null distance if its text is null or empty, has fewer than
    ``min_words`` words or repeats more than ``max_repeat_pct`` percent of them. The rest are compared with
    the most concentrated ``support`` fraction of their language and source, and are kept unless the tail
    probability of their distance under a normal distribution is below ``significance``.

    A null language or source is a valid group key. Rows are not deduplicated, and identical rows get
    identical results. A document alone in its group is never an outlier. Other columns are ignored.
    """
    n_words = F.col("n_words")
    failed = (n_words < max(min_words, 1)) | (
        100 * F.col("n_repeat_words") > max_repeat_pct * n_words
    )
    stats = materialize(compute_text_statistics(docs)).withColumns(
        {"base_failed": failed, "group": F.struct("lang", "source")}
    )
    stats = stats.withColumns(
        {
            f"x{i}": F.when(~failed, F.expr(formula))
            for i, formula in enumerate(_FEATURES)
        }
    )
    points = stats.filter(~F.col("base_failed")).select(
        "doc_id", "group", *(f"x{i}" for i in _FEATURE_INDICES)
    )
    models = fit_robust_covariance(points, support).select(
        "group", "centre", "precision"
    )

    max_distance = math.sqrt(
        chi_squared_quantile(1 - significance, len(_FEATURE_INDICES))
    )
    scored = join_lookup(stats, models, ["group"], "left", spread_by=["doc_id"])
    scored = scored.withColumn("distance", F.sqrt(_squared_distance()))
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~F.col("base_failed") & (F.col("distance") <= max_distance)).alias("kept"),
        *("distance", "n_capitals", "n_lines", "lang", "source"),
    )


def fit_robust_covariance(
    points: DataFrame, support: float, tolerance: float = 0.01, max_steps: int = 20
) -> DataFrame:
    """Estimate the ``centre``, ``precision`` matrix and ``log_det`` per ``group`` from features ``x0``, ``x1``, ...

    Runs concentration steps (C-steps) for all groups at once, initialized from both the median and the mean,
    until no log determinant decreases by more than ``tolerance``. Keeps the fit with the lower log determinant.
    """
    models = materialize(_initialize_models(points))
    for _ in range(max_steps):
        models = materialize(_run_concentration_step(points, models, support))
        if models.filter(
            F.col("previous_log_det") - F.col("log_det") > tolerance
        ).isEmpty():
            break
    best_model = F.min_by(
        F.struct("centre", "precision", "log_det"),
        F.struct(F.round("log_det", 9), "start"),
    )
    return materialize(
        models.groupBy("group").agg(best_model.alias("best")).select("group", "best.*")
    )


def _initialize_models(points: DataFrame) -> DataFrame:
    # Rounding leaves a few hundred distinct values, which bounds the memory used by the exact median.
    centres = points.groupBy("group").agg(
        F.array(*(F.median(F.round(f"x{i}", 2)) for i in _FEATURE_INDICES)).alias(
            "median"
        ),
        F.array(*(F.avg(f"x{i}") for i in _FEATURE_INDICES)).alias("mean"),
    )
    precision = [
        [(i == j) / min_std**2 for j in _FEATURE_INDICES]
        for i, min_std in enumerate(_FEATURES.values())
    ]
    return centres.select(
        "group",
        F.posexplode(F.array("median", "mean")).alias("start", "centre"),
        F.lit(precision).alias("precision"),
        F.lit(math.inf).alias("log_det"),
    )


def _run_concentration_step(
    points: DataFrame, models: DataFrame, support: float
) -> DataFrame:
    """Refit each model on the nearest ``support`` fraction of its points.

    Moments are summed per distance bin to avoid sorting each group's points. The bin that spans the
    cutoff gets a fractional weight, which also handles ties.
    """
    moments = {f"m{i}": f"x{i}" for i in _FEATURE_INDICES} | {
        f"m{i}_{j}": f"x{i} * x{j}" for i, j in _FEATURE_INDEX_PAIRS
    }
    model_keys = ["group", "start", "previous_log_det"]
    distance_bins = (
        join_lookup(
            points, models.drop("previous_log_det"), ["group"], spread_by=["doc_id"]
        )
        .withColumnRenamed("log_det", "previous_log_det")
        .groupBy(
            *model_keys,
            F.floor(F.log1p(_squared_distance()) * _BINS_PER_LOG_UNIT).alias("ring"),
        )
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
        )
    )
    model_window = Window.partitionBy(*model_keys)
    preceding_count = F.sum("n").over(model_window.orderBy("ring")) - F.col("n")
    bin_weight = (
        F.ceil(support * F.sum("n").over(model_window)) - preceding_count
    ) / F.col("n")
    means = (
        distance_bins.withColumn(
            "part", F.greatest(F.least(bin_weight, F.lit(1.0)), F.lit(0.0))
        )
        .groupBy(*model_keys)
        .agg(
            F.sum("n").alias("size"),
            *(
                F.expr(f"sum(part * {name}) / sum(part * n) AS {name}")
                for name in moments
            ),
        )
    )
    centre = F.array(*(f"m{i}" for i in _FEATURE_INDICES)).alias("centre")
    return means.select(
        *model_keys, centre, F.inline(F.array(_invert_matrix(_covariance(support))))
    )


def _covariance(support: float) -> Column:
    """Build the covariance matrix of the support points, with the normal consistency correction and variance floor."""
    correction = support / chi_squared_cdf(
        chi_squared_quantile(support, len(_FEATURE_INDICES)), len(_FEATURE_INDICES) + 2
    )
    min_stds = list(_FEATURES.values())

    def entry_sql(i: int, j: int) -> str:
        scatter = f"{correction}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j})"
        return (
            f"{scatter} + {min_stds[i] ** 2}D * (1 + {_SMALL_GROUP_THRESHOLD} / size)"
            if i == j
            else scatter
        )

    return F.array(
        *(
            F.expr(f"array({', '.join(entry_sql(i, j) for j in _FEATURE_INDICES)})")
            for i in _FEATURE_INDICES
        )
    )


def _invert_matrix(matrix: Column) -> Column:
    """Compute the ``precision`` and ``log_det`` of a positive definite matrix by in-place Gauss-Jordan elimination."""

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["precision"]
        pivot = cells[k][k]

        def update_cell(i: Column, j: Column) -> Column:
            scaled = F.when(j == k, 1.0).otherwise(cells[k][j]) / pivot
            return F.when(i == k, scaled).otherwise(
                F.when(j == k, 0.0).otherwise(cells[i][j]) - cells[i][k] * scaled
            )

        updated = F.transform(
            cells, lambda row, i: F.transform(row, lambda _, j: update_cell(i, j))
        )
        return F.struct(
            updated.alias("precision"),
            (state["log_det"] + F.log(pivot)).alias("log_det"),
        )

    initial_state = F.struct(matrix.alias("precision"), F.lit(0.0).alias("log_det"))
    return F.aggregate(F.lit(list(_FEATURE_INDICES)), initial_state, eliminate)


def _squared_distance() -> Column:
    term = "{times} * precision[{i}][{j}] * (x{i} - centre[{i}]) * (x{j} - centre[{j}])"
    return F.abs(
        F.expr(
            " + ".join(
                term.format(times=1 + (i < j), i=i, j=j)
                for i, j in _FEATURE_INDEX_PAIRS
            )
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    window_hashes = F.transform(
        starts, lambda pos: F.xxhash64(*(words[pos + i] for i in range(REPEAT_WINDOW)))
    )

    def count_repeats(hashes: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                hashes,
                lambda value, pos: F.struct(value.alias("hash"), pos.alias("at")),
            )
        )
        dup_starts = F.sort_array(
            _evaluate_once(ordered, _filter_adjacent_duplicates)["at"]
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            _evaluate_once(dup_starts, _count_covered_words),
        ).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW, _evaluate_once(window_hashes, count_repeats)
    ).otherwise(0)


def _filter_adjacent_duplicates(windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return (window["hash"] == F.get(windows, i - 1)["hash"]) | (
            window["hash"] == F.get(windows, i + 1)["hash"]
        )

    return F.filter(windows, is_duplicate)


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows beginning at ``starts``, which must be sorted ascending."""
    increments = F.transform(
        starts, lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))
    )
    return F.aggregate(increments, F.lit(0), lambda acc, words: acc + words)


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the lower incomplete gamma function."""
    x, shape = value / 2, dof / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(400)
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Find the chi-squared quantile by binary search, to four decimal places and capped at 200."""
    steps = range(1, 2_000_000)
    return (
        bisect_left(
            steps, probability, key=lambda step: chi_squared_cdf(step / 1e4, dof)
        )
        + 1
    ) / 1e4
