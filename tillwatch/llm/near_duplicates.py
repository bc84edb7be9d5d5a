"""Near-duplicate detection using b-bit MinHash.

1. Sketch every text in one pass. Documents with identical shingle sets are treated as exact duplicates
   and reduced to one representative.
2. Documents that share an LSH band are candidates. Buckets with the same minimum id (the *leader*) are
   merged into one *candidate group*, so a pair that shares many bands is not processed once per band.
3. Partition each group into blocks of bounded size. A task estimates similarities within its block by
   popcount, verifies likely pairs on their full shingle sets, and returns only the edges that merge
   components. Candidate pairs are never materialized as rows.
4. A multi-block group may have edges across blocks. Prune members that share too few shingles with
   other components, then compare the remaining members outside the largest component against every
   block. No bucket is capped or skipped.

Joins on potentially skewed keys use a materialized table on the other side, so that adaptive query
execution can split the skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.components import EDGE_SCHEMA, connected_components
from tillwatch.llm.frames import broadcast_if_small, select_id_and_text, materialize
from tillwatch.llm.minhash import SKETCH_SCHEMA, MinHash

# For block sizing, each document has a base weight of one, plus one per this many shingles.
_SHINGLES_PER_WEIGHT_UNIT = 1000


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 1000
) -> DataFrame:
    """Cluster near duplicates and return ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` per ``doc_id``.

    ``component_id`` is the minimum id in the connected component, and only that document is ``kept``.
    Null texts and texts with no words never match. The ``n_rows`` rows that share an id are treated as
    one document, which matches if any of its texts does. Rows with a null id never match and are
    reported as a single kept row. Other columns are ignored. ``block_size`` is the number of short
    documents a task compares at a time and does not affect the result.
    """
    texts = select_id_and_text(docs)
    sketches = materialize(texts.mapInArrow(minhash.sketch, SKETCH_SCHEMA))
    representatives, exact_edges = _split_exact_duplicates(
        sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    )
    candidates = materialize(
        _prefilter_by_signature(
            _build_candidate_groups(representatives, block_size), minhash
        )
    )
    texts = materialize(
        texts.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
        )
    )

    components = connected_components(
        exact_edges.unionByName(_find_edges_within_blocks(candidates, texts, minhash))
    )
    unresolved = _find_unresolved_candidates(
        candidates.filter(F.col("blocks") > 1), components, texts, minhash
    )
    if not unresolved.isEmpty():
        cross_block_edges = _find_edges_across_blocks(
            unresolved, texts, minhash, block_size
        )
        components = connected_components(components.unionByName(cross_block_edges))

    doc_stats = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component")).alias("kept")
    labelled = _with_component(doc_stats, components)
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        is_kept,
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns.

    Rows that share an id are deduplicated to the lexicographically greatest text. All null-id rows are kept.
    """
    dedup_results = find_near_duplicates(docs, minhash)
    duplicates = materialize(
        dedup_results.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
            "doc_id", "kept"
        )
    )
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    unique_docs = rows.join(
        broadcast_if_small(duplicates), "doc_id", "left_anti"
    ).select("document.*")
    if (repeated_ids := duplicates.filter("kept")).isEmpty():
        return unique_docs
    rows_by_id = rows.join(
        broadcast_if_small(repeated_ids), "doc_id", "left_semi"
    ).groupBy("doc_id")
    return unique_docs.union(
        rows_by_id.agg(F.max_by("document", F.struct("text")).alias("document")).select(
            "document.*"
        )
    )


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, keyed by its minimum id, and edges from duplicates to that id."""
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "signature", "bands")
    ]
    by_digest = sketches.groupBy("digest")
    representatives = materialize(
        by_digest.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), *sketch_aggs
        )
    )
    parents = representatives.filter(F.col("n") > 1).select(
        "digest", F.col("doc_id").alias("parent")
    )
    return representatives, sketches.join(parents, "digest").select(
        F.col("doc_id").alias("child"), "parent"
    )


def _build_candidate_groups(representatives: DataFrame, block_size: int) -> DataFrame:
    """Return one row per (leader, candidate), with the number of ``blocks`` the group requires."""
    doc_bands = representatives.select("doc_id", F.explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    memberships = (
        doc_bands.join(materialize(buckets.filter(F.col("n") > 1)), "band")
        .select("leader", "doc_id")
        .distinct()
    )
    candidates = materialize(
        memberships.join(
            representatives.select("doc_id", "n_shingles", "signature"), "doc_id"
        )
    )
    block_counts = candidates.groupBy("leader").agg(
        F.ceil(F.sum(_document_weight()) / block_size).alias("blocks")
    )
    large_groups = broadcast_if_small(
        materialize(block_counts.filter(F.col("blocks") > 1))
    )
    return candidates.join(large_groups, "leader", "left").fillna(1, "blocks")


def _prefilter_by_signature(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop candidates with no similar signature in their single-block group, before texts are shuffled."""
    small_groups = candidates.filter(F.col("blocks") == 1).groupBy("leader")
    filtered = small_groups.applyInArrow(
        lambda block: minhash.with_likely_partner(block), candidates.schema.toNullable()
    )
    return filtered.unionByName(candidates.filter(F.col("blocks") > 1))


def _find_edges_within_blocks(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find edges within each block. Replicating the leader to every block usually connects a large duplicate cluster."""
    assigned_block = F.array(_assign_block_id("blocks"))
    block_ids = F.when(
        F.col("doc_id") == F.col("leader"), _all_block_ids("blocks")
    ).otherwise(assigned_block)
    probes = candidates.withColumns(
        {"component": F.col("doc_id"), "probe": F.lit(True)}
    ).join(texts, "doc_id")
    return _verify_candidates(probes.withColumn("block", F.explode(block_ids)), minhash)


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return candidates in multi-block groups that could still match another component.

    Shingles that occur in only one component cannot contribute to such a match. This prunes, in linear
    time, the many documents that share a bucket only because they contain a common passage.
    """
    if candidates.isEmpty():
        return candidates
    candidates = materialize(_with_component(candidates, components))
    spans_components = (F.min("component") < F.max("component")).alias("mixed")
    group_stats = candidates.groupBy("leader").agg(
        spans_components, F.min("n_shingles").alias("smallest")
    )
    candidates = candidates.join(
        broadcast_if_small(materialize(group_stats.filter("mixed").drop("mixed"))),
        "leader",
    )

    docs = candidates.select("doc_id", "component").distinct().join(texts, "doc_id")
    shingles = materialize(
        docs.mapInArrow(
            minhash.shingle_rows, "doc_id long, component long, shingle long"
        )
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle").agg(spans_components).filter("mixed")
    )
    shared_counts = (
        shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("doc_id")
        .agg(F.count("*").alias("shared"))
    )
    min_union_size = F.col("n_shingles") + F.greatest(
        F.col("smallest") - F.col("shared"), F.lit(0)
    )
    can_match = 100 * F.col("shared") >= minhash.min_similarity_pct * min_union_size
    return materialize(candidates.join(shared_counts, "doc_id").filter(can_match))


def _find_edges_across_blocks(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Compare each probe block (candidates outside the largest component) with each target block (the whole group)."""
    weights = candidates.groupBy("leader", "component").agg(
        F.sum(_document_weight()).alias("weight")
    )
    layout = weights.groupBy("leader").agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_size).alias("probe_blocks"),
        F.ceil(F.sum("weight") / block_size).alias("target_blocks"),
    )
    layout = broadcast_if_small(materialize(layout.filter(F.col("probe_blocks") > 0)))

    def build_assignment(
        is_probe: bool, probe_block: Column, target_block: Column
    ) -> Column:
        block_id = probe_block * F.col("target_blocks") + target_block
        return F.struct(F.lit(is_probe).alias("probe"), block_id.alias("block"))

    as_probe = F.transform(
        _all_block_ids("target_blocks"),
        lambda i: build_assignment(True, _assign_block_id("probe_blocks"), i),
    )
    as_target = F.transform(
        _all_block_ids("probe_blocks"),
        lambda i: build_assignment(False, i, _assign_block_id("target_blocks")),
    )
    assignments = F.when(F.col("component") == F.col("largest"), as_target).otherwise(
        F.concat(as_probe, as_target)
    )
    return _verify_candidates(
        candidates.join(layout, "leader")
        .join(texts, "doc_id")
        .select("*", F.inline(assignments)),
        minhash,
    )


def _verify_candidates(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    blocks = candidates.select(
        "leader", "block", "probe", "component", "signature", "text"
    ).groupBy("leader", "block")
    return blocks.applyInArrow(lambda block: minhash.confirm(block), EDGE_SCHEMA)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _document_weight() -> Column:
    return 1 + F.col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT


def _assign_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)
