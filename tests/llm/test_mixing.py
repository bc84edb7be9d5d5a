from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm.mixing import (
    apply_mix,
    cyclic_weights,
    build_mix_report,
    plan_mix,
    word_counts,
)
from tillwatch.session import create_literal_df


def create_sizes_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, source string, size bigint")


def create_weights_df(spark, rows):
    return create_literal_df(spark, rows, "source string, weight double")


def test_counts_words_in_edge_case_texts(spark):
    sizes_df = word_counts(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "size")
    )
    assert [row.size for row in sorted(sizes_df.collect())] == [
        len(split_words(text)) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.usefixtures("as_if_large")
def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a2", "￮", "𝄞", None]
    weights_df = cyclic_weights(
        create_sizes_df(spark, [(1, source, 1) for source in sources[::-1] * 2]),
        (5, 2, 1),
    )
    assert dict(weights_df.collect()) == dict(zip(sources, (5, 2, 1) * 3))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("share", "targets"), [(1, [20, 300, 340, 340]), (3, [20, 300, 800, 680])]
)
def test_redistributes_excess_budget_from_capped_sources(spark, share, targets):
    # Of 1,000 words, "tiny" is allocated 500 but capped at 20. "small" then gets 588 of the remaining 980, capped at 300.
    totals = {
        "tiny": 10,
        "small": 150,
        "large": 400,
        None: 340,
        "unweighed": 100,
        "empty": None,
    }
    sizes_df = create_sizes_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(totals.items())]
    )
    weights = [
        ("tiny", 5),
        ("small", 1),
        ("small", 2),
        ("large", 1),
        (None, 1),
        ("empty", 9),
        ("absent", 9),
    ]
    plan_df = plan_mix(
        sizes_df, create_weights_df(spark, weights), total_share=share, max_repeats=2
    )
    assert {row.source: row.target for row in plan_df.collect()} == pytest.approx(
        dict(zip(totals, [*targets, 0, 0]))
    )


@pytest.mark.usefixtures("as_if_large")
def test_resamples_documents_at_source_rate(spark):
    rows = [
        (doc_id, "word " * (doc_id % 7), None, "hot" if doc_id % 3 else None)
        for doc_id in range(3000)
    ]
    rows += [(None, None, None, "hot"), rows[1]]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows),
        "rate",
        "seed",
        "document",
        "key",
        "col",
        "_salt",
        "with.dot",
    )
    sizes_df = word_counts(docs)
    plan_df = plan_mix(sizes_df, create_weights_df(spark, [("hot", 1), (None, 4)]))
    mixed_rows = apply_mix(docs, plan_df).collect()

    assert (
        set(mixed_rows) <= set(docs.collect())
        and list(mixed_rows[0].asDict()) == docs.columns
    )
    assert Counter(apply_mix(docs.repartition(5), plan_df).collect()) == Counter(
        mixed_rows
    )
    output_counts = Counter(row.doc_id for row in mixed_rows)
    report = build_mix_report(sizes_df, plan_df).collect()
    input_counts = Counter(row[0] for row in rows)
    assert Counter(row.doc_id for row in report) == input_counts
    assert all(
        row.taken * input_counts[row.doc_id] == output_counts[row.doc_id] * row.size
        for row in report
    )
    for source, rate, expected_copies in [("hot", 0.3, {0, 1}), (None, 2.4, {2, 3})]:
        source_rows = [row for row in report if row.source == source]
        assert source_rows[0].rate == pytest.approx(rate, rel=0.01)
        assert {row.copies for row in source_rows} == expected_copies
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.01
        )
