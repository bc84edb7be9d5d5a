"""Predefined queries that apply each operator to a full table.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains ``documents`` (``doc_id``, ``text``, ``lang``,
``source``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``) as
``<table>.parquet``.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import mixing
from tillwatch.llm.arrays import list_values
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.frames import WORD_PATTERN, text_or_empty
from tillwatch.llm.language import identify_languages, train_language_model
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.minhash import MinHash
from tillwatch.llm.near_duplicates import find_near_duplicates
from tillwatch.llm.quality_classifier import score_quality, train_quality
from tillwatch.llm.quality_rules import apply_quality_rules
from tillwatch.llm.token_files import read_tokens, write_tokens
from tillwatch.llm.toxicity import score_toxicity, train_toxicity_model
from tillwatch.session import new_scratch_path
from tillwatch.sources.inputs import InputTables

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding 20% out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, load_training_labels(spark, data_dir, "toxic"))
    )
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, holding 20% out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality(docs, load_training_labels(spark, data_dir, "quality"))
    )
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules for its language and source."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix samples from each document."""
    word_counts = mixing.word_counts(read_table(spark, data_dir, "documents"))
    return mixing.build_mix_report(word_counts, build_default_mix_plan(word_counts))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with at least 85% Jaccard similarity on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, MinHash(shingle_words=3, min_similarity_pct=85)
    ).drop("n_rows")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all license texts and notices in the documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, token count and checksum."""
    tokens = write_default_token_files(read_table(spark, data_dir, "documents"))
    return tokens.select(
        "doc_id",
        "start",
        "n_tokens",
        F.arrow_udf(_crc32, "long")("token_ids").alias("ids_crc32"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve candidate benchmark items for each document and flag contamination."""
    return find_contamination(
        read_table(spark, data_dir, "documents"), load_benchmark_items(spark, data_dir)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 25% out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(InputTables(spark, data_dir).path(table))


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``label_col`` from ``labels`` as ``label``, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~_in_fold(0, of=5)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load benchmark passages as completion tasks: the first 75% of words form the question, the rest the answer."""
    words = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    question_length = F.ceil(F.size(words) * 0.75).cast("int")
    return read_table(spark, data_dir, "benchmark").select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def build_default_mix_plan(word_counts: DataFrame) -> DataFrame:
    """Plan a mix 1.5x the corpus size, cycling through ``SOURCE_WEIGHTS`` and upsampling each source at most 2x."""
    return mixing.plan_mix(
        word_counts,
        mixing.cyclic_weights(word_counts, SOURCE_WEIGHTS),
        total_share=1.5,
        max_repeats=2,
    )


def write_default_token_files(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read them back. Defaults to a shared scratch path and the ``$TOKENIZER_DIR`` tokenizer."""
    path = path or new_scratch_path(docs.sparkSession)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(
        docs,
        path,
        tokenizer_file,
        end_id=END_ID,
        word_by_word=True,
        metadata=("lang", "source"),
    )
    return read_tokens(docs.sparkSession, path)


def _in_fold(fold: int, *, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _crc32(token_ids: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each token id list, encoded as little-endian 32-bit integers."""
    ids, offsets = list_values(token_ids)
    ids = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])],
        pa.int64(),
    )
