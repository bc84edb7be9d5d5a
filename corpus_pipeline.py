"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains the ``labels`` and ``benchmark``
tables. All stages except the last preserve the input columns, regardless of their names. Every
stage treats null text as an empty string and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import queries
from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.frames import materialize
from tillwatch.llm.mixing import apply_mix, word_counts
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.quality_classifier import score_quality, train_quality


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop rows predicted to be low quality.

    All rows are kept if there are no labels.
    """
    model = train_quality(docs, queries.load_training_labels(spark, sf_dir, "quality"))
    scored_df = score_quality(
        docs.select("text", F.struct("*").alias("document")), model
    )
    return scored_df.filter(F.col("predicted") == 1).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for each ``doc_id`` contaminated by a benchmark item. Rows with a null id are kept."""
    return drop_contaminated(docs, queries.load_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target size. Copies keep their ``doc_id``."""
    return apply_mix(docs, queries.build_default_mix_plan(word_counts(docs)))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, as token ids in ``doc_id`` order and return the file contents."""
    return queries.write_default_token_files(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated_docs),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each output to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
