"""Tests for the predefined queries and the corpus pipeline, using sample and synthetic tables."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import write_parquet
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_token_files import tokenizer_file
from tillwatch.llm import queries, queries_sql
from tillwatch.llm.frames import materialize


def write_corpus(data_dir, documents=(), labels=(), benchmark=()) -> str:
    write_parquet(
        data_dir / "documents.parquet", documents, StructType.fromDDL(DOCUMENTS)
    )
    write_parquet(
        data_dir / "labels.parquet",
        labels,
        StructType.fromDDL("doc_id bigint, quality int, toxic int"),
    )
    write_parquet(
        data_dir / "benchmark.parquet",
        benchmark,
        StructType.fromDDL("item_id bigint, text string"),
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "fold"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", (0, 5)),
        (queries.quality_scores, "labels", "quality", "predicted", (0, 5)),
        (queries.language_predictions, "documents", "lang", "lang_pred", (2, 4)),
    ],
)
def test_accuracy_on_held_out_sample_documents(
    spark, medium_dir, query, table, truth, guess, fold
):
    labels = dict(
        queries.read_table(spark, medium_dir, table).select("doc_id", truth).collect()
    )
    predictions = query(spark, medium_dir).collect()
    assert (
        len(predictions) == queries.read_table(spark, medium_dir, "documents").count()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[1] == fold[0])
        for row in predictions
    )
    assert (
        np.mean(
            [
                row[guess] == labels[row.doc_id]
                for row in predictions
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.93
    )


def test_near_duplicate_groups_match_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, small_dir),
        small_dir,
        queries_sql.NEAR_DUPLICATE_GROUPS,
    )


def test_token_checksums(spark, tmp_path):
    token_ids = [
        *Tokenizer.from_file(tokenizer_file())
        .encode("Some words.", add_special_tokens=False)
        .ids,
        1,
    ]
    data_dir = write_corpus(
        tmp_path, [(9, None, None, None), (4, "Some words.", None, None)]
    )
    expected = [
        (4, 0, len(token_ids), zlib.crc32(np.array(token_ids, "<u4"))),
        (9, len(token_ids), 1, zlib.crc32(b"\1\0\0\0")),
    ]
    assert sorted(queries.token_checksums(spark, data_dir).collect()) == expected


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    high_quality_ids = range(60)
    low_quality_ids = range(60, 80)
    near_duplicate_id = 80
    contaminated_id = 81
    texts = [generate_text(seed) for seed in high_quality_ids] + [
        " | ".join(generate_text(seed).split()) for seed in low_quality_ids
    ]
    texts += [
        generate_text(0) + " more",
        f"{generate_text(81)} {generate_text(500, 30)}",
        generate_text(82, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(doc_id in high_quality_ids), None) for doc_id in range(0, 80, 2)
    ]
    rows += [rows[5], (None, generate_text(99), None, "a")]
    data_dir = write_corpus(
        tmp_path, rows, labels, [(1, generate_text(500, 30)), (2, None)]
    )

    docs_df = with_conflicting_columns(
        queries.read_table(spark, data_dir, "documents"),
        "score",
        "document",
        "kept",
        "rate",
        "shard",
    )
    columns = docs_df.columns
    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))

    raw, filtered, deduplicated, decontaminated, mixed, tokenized = id_counts
    assert (
        set(low_quality_ids)
        <= set(raw - filtered)
        <= {*low_quality_ids, *range(83, len(texts))}
    )
    assert (filtered - deduplicated, deduplicated - decontaminated) == (
        {near_duplicate_id: 1, 5: 1},
        {contaminated_id: 1},
    )
    assert (
        set(mixed) <= set(decontaminated)
        and max(mixed.values()) == 2
        and tokenized == mixed
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
