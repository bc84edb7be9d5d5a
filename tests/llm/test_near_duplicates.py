import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm.components import EDGE_SCHEMA, connected_components
from tillwatch.llm.minhash import MinHash
from tillwatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillwatch.session import create_literal_df


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    texts, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root_id, doc_id == root_id)
        for doc_id, root_id in components.items()
    ]


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("size", "percent", "block_size"), [(3, 85, 6), (5, 80, 1000)])
def test_components_match_brute_force(spark, size, percent, block_size):
    rng = random.Random(0)
    base_words = generate_text(0, 100).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nwords",
        "ÉTÉ",
        "été",
        generate_text(1, 20_000),
        generate_text(1, 19_000),
    ]
    # Edited copies above and below the similarity threshold, some of which match only each other.
    for i in range(40):
        edited = [f"edit{i}" if rng.random() < 0.03 else word for word in base_words]
        texts += [" ".join(edited), " ".join(edited[1:])][: 1 + i % 2]
    texts += [
        generate_text(2, 80) + " " + generate_text(100 + i, 25) for i in range(25)
    ]
    texts += [make_numbered_words(4 * step, 4 * step + 80) for step in range(25)]
    texts += [
        make_numbered_words(start, start + count + size - 1)
        for start, count in [(1000, 100), (1000, percent)]
    ]
    texts += [
        make_numbered_words(start, start + count + size - 1)
        for start, count in [(2000, 100), (2000, percent - 1)]
    ]
    texts += [generate_text(3)] * 60
    rng.shuffle(texts)

    docs_df = with_conflicting_columns(
        documents(spark, texts), "kept", "component", "leader", "signature"
    )
    result_df = find_near_duplicates(docs_df, MinHash(size, percent), block_size).drop(
        "n_rows"
    )
    assert sorted(result_df.collect()) == brute_force_near_duplicates(
        texts, size, percent
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    texts_by_id = {
        1: [generate_text(1)] * 2,
        2: [generate_text(1) + " more"],
        3: [None],
        4: [""],
        5: ["a", "b"],
        None: [generate_text(1)] * 2,
    }
    rows = [
        (doc_id, text, None, None)
        for doc_id, texts in texts_by_id.items()
        for text in texts
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "document"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (None, generate_text(1)),
        (None, generate_text(1)),
        (1, generate_text(1)),
        (3, None),
        (4, ""),
        (5, "b"),
    ]
    assert (
        deduplicated_df.orderBy("doc_id").select("doc_id", "text").collect() == expected
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_jaccard_estimate_corrects_for_hash_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    starts = [1000 * pair + shift for pair in range(100) for shift in (0, 200 - shared)]
    batch = pa.record_batch(
        {
            "doc_id": starts,
            "text": [make_numbered_words(start, start + 200) for start in starts],
        }
    )
    signatures = minhash.signatures(pa.Table.from_batches(minhash.sketch([batch])))
    assert signatures[0].nbytes == bits * minhash.permutations // 8
    estimates = minhash.estimate(signatures[::2], signatures[1::2])
    assert np.mean(estimates) == pytest.approx(shared / (400 - shared), abs=0.02)


def test_components_are_merged_across_partitions(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 130)),
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    rng.shuffle(edges)
    edges_df = create_literal_df(spark, [*edges, (None, 1)], EDGE_SCHEMA).repartition(4)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(edges_df, links_per_task=20).collect()
    assert sorted(actual) == sorted(
        (node, root_id) for node, root_id in expected.items() if node != root_id
    )
