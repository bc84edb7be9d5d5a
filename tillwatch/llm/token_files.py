"""Store token ids as Parquet list columns optimized for selective reads.

A dataset is a directory with two tables. ``tokens`` has one row per document, sorted by ``doc_id``
within and across files. Token ids are dictionary encoded; document ids and offsets are delta encoded.
Row groups and pages are small and have page indexes, so a filter on an id or a position reads only a
few pages, and a query on lengths or metadata skips the token column. ``shards`` has one row per file with
the global position of its first token. It is written last, so its presence marks the dataset as complete.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import list_array, chunk_batches
from tillwatch.llm.frames import broadcast_if_small, text_or_empty
from tillwatch.llm.token_encoder import TokenEncoder

_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet settings that control read granularity: row group size, and maximum bytes and documents per page."""

    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 512

    def options(self) -> dict[str, str]:
        delta_encoding_options = {
            f"parquet.enable.dictionary#{name}": "false"
            for name in ("doc_id", "offset", "end_offset")
        }
        return delta_encoding_options | {
            "parquet.writer.version": "v2",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_documents),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "100",
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    word_by_word: bool = False,
    metadata: Sequence[str] = (),
    layout: ParquetLayout = ParquetLayout(),
) -> None:
    """Tokenize each document in full, append ``end_id``, and write a new dataset to ``path``.

    ``tokenizer_file`` is a ``tokenizers`` library file and is only read on the driver. No special
    tokens are added. ``word_by_word`` encodes each distinct word once, which is several times faster and gives
    the same ids if the tokenizer splits on whitespace and punctuation; other tokenizers raise ``ValueError``.

    Null text is treated as empty and produces only the end id. Every row is written: null ids sort
    first, and rows with duplicate ids are ordered by text. The columns listed in ``metadata`` are
    stored in a single ``metadata`` struct, and all other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if word_by_word and not TokenEncoder(tokenizer_json).can_work_by_word():
        raise ValueError(
            f"{tokenizer_file} does not split at white space and punctuation; it needs whole texts."
        )
    # Workers reuse broadcast values across tasks, so storing the encoder in one preserves its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = TokenEncoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        tokens_written = 0
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            ids, offsets = (encoder.by_word if word_by_word else encoder.whole)(
                chunk["text"]
            )
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            offset_columns = {
                "offset": tokens_written + offsets[:-1],
                "end_offset": tokens_written + offsets[1:],
            }
            passthrough_columns = {
                name: chunk[name] for name in chunk.schema.names if name != "text"
            }
            yield pa.record_batch(
                passthrough_columns
                | offset_columns
                | {"token_ids": list_array(ids, offsets)}
            )
            tokens_written += len(ids)

    metadata_columns = [F.struct(*metadata).alias("metadata")] if metadata else []
    input_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *metadata_columns
    )
    sorted_df = input_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_df = sorted_df.withColumn("shard", F.spark_partition_id())
    schema = f"{sorted_df.drop('text').schema.toNullable().toDDL()}, offset long, end_offset long, token_ids array<int>"
    encoded_df = sorted_df.mapInArrow(encode_batches, schema)
    encoded_df.write.options(**layout.options()).parquet(
        f"{path}/tokens", compression="zstd"
    )

    tokens = docs.sparkSession.read.schema(encoded_df.schema).parquet(f"{path}/tokens")
    shards = tokens.groupBy("shard").agg(
        F.count("*").alias("documents"), F.max("end_offset").alias("tokens")
    )
    first_token = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shards.withColumn("first_token", first_token).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global offset), ``n_tokens``, ``token_ids`` and any ``metadata``.

    Supports predicate pushdown on ``doc_id`` and column pruning.
    """
    return _with_token_positions(
        spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/shards")
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the ``read_tokens`` rows that overlap token positions ``[start, stop)``, reading only their pages."""
    tokens = spark.read.parquet(f"{path}/tokens")
    shards = spark.read.parquet(f"{path}/shards")
    overlapping_shards = shards.filter(
        (F.col("first_token") < stop) & (F.col("first_token") + F.col("tokens") > start)
    )
    first, last = overlapping_shards.agg(
        *(agg_fn(F.struct("shard", "first_token")) for agg_fn in (F.min, F.max))
    ).first()
    if first is None or stop <= start:
        return _with_token_positions(tokens.limit(0), shards)
    shard = F.col("shard")
    ends_after_start = (shard > first.shard) | (
        F.col("end_offset") > start - first.first_token
    )
    starts_before_stop = (shard < last.shard) | (
        F.col("offset") < stop - last.first_token
    )
    return _with_token_positions(
        tokens.filter(
            shard.between(first.shard, last.shard)
            & ends_after_start
            & starts_before_stop
        ),
        shards,
    )


def _with_token_positions(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    return tokens.join(broadcast_if_small(shards), "shard").select(
        "doc_id",
        (F.col("first_token") + F.col("offset")).alias("start"),
        (F.col("end_offset") - F.col("offset")).alias("n_tokens"),
        *(name for name in ("token_ids", "metadata") if name in tokens.columns),
    )
