"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillwatch.llm.arrays import chunk_slices
from tillwatch.session import new_scratch_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# With a few numeric columns, this many rows produce a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as a string, with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory as Parquet and read it back.

    Unlike a checkpoint, the result has columnar compression, supports column pruning and has a known size.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ID table if it is small, so that joins avoid shuffling document text."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: DataType | str
) -> Column:
    """Apply ``function`` to the ``text`` column as an Arrow UDF, in null-free chunks of bounded size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [function(texts[bounds]) for bounds in chunk_slices(texts)]
            )

    # The UDF is deterministic, but marking it nondeterministic stops a filter on its result from re-evaluating it.
    return F.arrow_udf(apply, result_type).asNondeterministic()(text_or_empty())
