"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm.arrays import splitmix64
from tillwatch.llm.bm25 import Bm25Index
from tillwatch.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tillwatch.session import create_literal_df

QUESTION = "Which river of the northern plain freezes first when the winter wind turns to the east?"
ANSWER = "The Velm, since it is shallow"


def items(spark, *rows):
    filler_items = [
        (100 + seed, generate_text(1000 + seed, 30), generate_text(2000 + seed, 8))
        for seed in range(40)
    ]
    return create_literal_df(
        spark, [*rows, *filler_items], "item_id bigint, question string, answer string"
    )


@pytest.mark.parametrize("block_items", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.15, 0.45, 0.9])
def test_bm25_index_matches_brute_force_scoring(block_items, threshold):
    rng = np.random.default_rng(0)
    bags = [
        Counter((rng.zipf(1.3, rng.integers(0, 25)) % 300).tolist()) for _ in range(70)
    ]
    queries = [
        set((rng.zipf(1.3, rng.integers(0, 60)) % 400).tolist()) for _ in range(40)
    ] + [set(bags[-1])]
    doc_freq = Counter(term for bag in bags for term in bag)
    mean_length = np.mean([bag.total() for bag in bags])

    def bm25(query, bag: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * bag.total() / mean_length)
        idf = {
            term: math.log(1 + (70 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            for term in query
        }
        return sum(
            idf[term] * bag[term] * 2.2 / (bag[term] + length_norm) for term in query
        )

    def flatten_and_hash(groups) -> tuple[np.ndarray, np.ndarray]:
        group_indices, terms = np.array(
            [(i, term) for i, group in enumerate(groups) for term in group]
        ).T
        return splitmix64(terms.astype(np.uint64)), group_indices

    index = Bm25Index(
        *flatten_and_hash(bag.elements() for bag in bags), len(bags), block_items
    )
    hashes, query_indices = flatten_and_hash(queries)
    positions, terms = index.vocabulary.find(hashes)
    actual = {
        (query, item): score
        for query, item, score in index.search_all(
            query_indices[positions], terms, threshold
        )
    }
    pairs = [
        (query, item)
        for query in range(len(queries))
        for item in range(len(bags))
        if bags[item]
    ]
    scores = {
        (query, item): bm25(queries[query], bags[item]) / bm25(bags[item], bags[item])
        for query, item in pairs
    }
    assert actual and actual == pytest.approx(
        {pair: score for pair, score in scores.items() if score >= threshold}
    )


@pytest.mark.parametrize("max_index_bytes", [5000, 8 << 20])
def test_detects_item_at_any_position(spark, max_index_bytes):
    long_item = generate_text(5, 300)
    texts = [
        f"{generate_text(seed, seed)} {QUESTION} {ANSWER} {generate_text(seed, 9)}"
        for seed in range(0, 700, 7)
    ]
    texts += [
        f"{generate_text(1, 40_000)} {long_item}",
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 500) for seed in range(10, 30)),
    ]
    benchmark = items(spark, (1, QUESTION, ANSWER), (2, long_item, None))
    matches = find_contamination(
        documents(spark, texts), benchmark, max_index_bytes=max_index_bytes
    ).collect()
    full_score = pytest.approx(1)
    assert sorted(matches) == [
        *((doc_id, 1, True, full_score, 1, 1) for doc_id in range(100)),
        (100, 2, True, full_score, 1, 0),
    ]


def test_scores_do_not_depend_on_index_shard_count(spark):
    preamble = "Read the passage below with care and then choose the one answer that fits it best"
    benchmark = items(
        spark,
        *(
            (n, f"{preamble} {generate_text(n, 12 + n * n)}", generate_text(50 + n, 5))
            for n in range(12)
        ),
    )
    texts = [
        f"{generate_text(90 + n, 20 * n)} {preamble} {generate_text(n, 8 + n * n // 2)}"
        for n in range(12)
    ]
    docs = documents(spark, [*texts, preamble])
    unsharded, sharded = (
        sorted(find_contamination(docs, benchmark, max_index_bytes=size).collect())
        for size in (8 << 20, 5000)
    )
    assert len(unsharded) >= 12 and all(row.score < 1 for row in unsharded)
    assert sharded == [
        (*row[:3], pytest.approx(row.score), *row[4:]) for row in unsharded
    ]


@pytest.mark.parametrize("max_index_bytes", [5000, 8 << 20])
def test_items_are_not_collected_and_documents_are_read_once(
    spark, monkeypatch, max_index_bytes
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, [QUESTION, generate_text(1)])
    benchmark = items(spark, (1, QUESTION, ANSWER))
    monkeypatch.setattr(
        type(benchmark), "toArrow", lambda _: pytest.fail("A table was collected.")
    )
    matches_df = find_contamination(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark,
        max_index_bytes=max_index_bytes,
    )
    assert [row[:3] for row in matches_df.collect()] == [(0, 1, True)]
    assert rows_read.value == 2


def test_retrieved_items_are_verified_by_overlap(spark):
    words = QUESTION.split()
    texts = [
        f"Q: {QUESTION.upper().replace(' ', ' – ')}\nA: {ANSWER}",
        QUESTION,
        QUESTION.replace("freezes", "thaws") + " " + ANSWER,
        " filler ".join(map(" ".join, zip(words, words[1:], words[2:]))),
    ]
    matches_df = find_contamination(
        documents(spark, texts), items(spark, (1, QUESTION, ANSWER))
    ).drop("item_id", "score")
    assert sorted(matches_df.collect()) == [
        (0, True, 1, 1),
        (1, True, 1, 0),
        (2, True, 15 / 16, 1),
        (3, False, 0, 0),
    ]


def test_flags_question_or_answer_alone_regardless_of_relative_length(spark):
    benchmark = items(
        spark,
        (1, generate_text(1, 45), generate_text(2, 12)),
        (2, generate_text(3, 30), generate_text(4, 150)),
    )
    docs = documents(
        spark,
        [
            f"{generate_text(5)} {generate_text(2, 12)} {generate_text(6)}",
            f"{generate_text(7)} {generate_text(3, 30)} {generate_text(8)}",
        ],
    )
    full_score = pytest.approx(1)
    assert sorted(find_contamination(docs, benchmark).collect()) == [
        (0, 1, True, full_score, 0, 1),
        (1, 2, True, full_score, 1, 0),
    ]


@pytest.mark.parametrize(
    ("rule", "max_index_bytes"),
    [
        (ContaminationRule(), 8 << 20),
        (ContaminationRule(), 5000),
        (ContaminationRule(0.9, run_words=2, min_overlap=0.3, min_words=2), 8 << 20),
    ],
)
def test_contamination_matches_brute_force_verification(spark, rule, max_index_bytes):
    rng = random.Random(0)
    sizes = [0, 1, 2, 3, 5, 12, 30]
    preamble = [f"p{i}" for i in range(15)]

    def generate_words(size: int) -> list[str]:
        prefix = preamble[: size // 2] if size > 5 else []
        return prefix + [f"w{rng.randrange(500)}" for _ in range(size - len(prefix))]

    def sample_spans(words: list[str]) -> list[str]:
        span_length = rng.choice([4, 5, 9, 15])
        spans = [
            words[start : start + span_length]
            for start in range(0, len(words), span_length)
        ]
        return [word for span in spans if rng.random() < 0.6 for word in [*span, "gap"]]

    def count_matched_words(words: list[str], text: str) -> int:
        ngram_size = min(rule.run_words, len(words))
        starts = [
            start
            for start in range(len(words) - ngram_size + 1)
            if f" {' '.join(words[start:][:ngram_size])} " in text
        ]
        return len({start + offset for start in starts for offset in range(ngram_size)})

    def is_contaminated(parts: tuple, text: str) -> bool:
        counts = [count_matched_words(words, text) for words in parts]
        total = sum(map(len, parts))
        overlap = max(count / max(len(words), 1) for count, words in zip(counts, parts))
        return (
            total >= 3
            and overlap >= rule.min_overlap
            and sum(counts) >= min(rule.min_words, total)
        )

    qa_pairs = [
        (generate_words(question_len), generate_words(answer_len))
        for question_len in sizes
        for answer_len in sizes
    ]
    texts = [
        f" {' '.join(sample_spans(answer) + sample_spans(question))} "
        for question, answer in qa_pairs
        for _ in range(8)
    ]
    rows = [(item_id, *map(" ".join, parts)) for item_id, parts in enumerate(qa_pairs)]
    matches_df = find_contamination(
        documents(spark, texts), items(spark, *rows), rule, max_index_bytes
    ).filter("contaminated")
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, parts in enumerate(qa_pairs)
        if is_contaminated(parts, text)
    ]
    assert (
        expected
        and sorted(matches_df.select("doc_id", "item_id").collect()) == expected
    )


def test_drops_only_contaminated_documents(spark):
    rows = (
        [(1, QUESTION, None, None)] * 2
        + [(2, "yes", None, None)] * 2
        + [(None, None, None, None)]
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "contaminated", "item_id"
    )
    edge_case_items = [
        (None, QUESTION, None),
        (None, QUESTION, None),
        (3, None, None),
        (4, "", "yes"),
    ]
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(items(spark, *edge_case_items), "text", "doc_id")
    )
    assert (
        clean_df.columns == docs.columns
        and [row[:4] for row in clean_df.collect()] == rows[2:]
    )


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), items(spark)).collect() == []
    assert (
        find_contamination(
            documents(spark, [QUESTION]), items(spark).limit(0)
        ).collect()
        == []
    )
