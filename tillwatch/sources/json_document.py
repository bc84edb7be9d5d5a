"""Parallel reader and writer for a pretty-printed JSON object of scalars and arrays of flat records.

An array may have a record per store, so no task ever holds an entire array in memory. Spark sorts and
serializes the records, and the resulting part files are then concatenated into a single file.
"""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.skew import with_running_sums
from tillwatch.session import run_concurrently, new_scratch_path
from tillwatch.sources.files import Location

_RECORD_INDENT = "\n    "


def _format_json_record() -> Column:
    """Serialize a row as an indented JSON object, with a leading comma to separate it from the previous record."""
    pretty_json = F.to_json(
        F.struct("*"), {"pretty": "true", "ignoreNullFields": "false"}
    )
    normalized_json = F.regexp_replace(pretty_json, r'(\n  "[^"]*") :', "$1:")
    return F.replace(
        F.concat(F.lit(",\n"), normalized_json), F.lit("\n"), F.lit(_RECORD_INDENT)
    )


def _write_record_parts(rows: DataFrame, folder: Location) -> list[Location]:
    """Write the serialized records to ``folder`` and return the non-empty part files in record order."""
    # The text writer appends a line separator to each row, so use the record's closing brace as the separator.
    rows.select(F.rtrim(_format_json_record(), F.lit("}"))).write.text(
        folder.path, compression="none", lineSep="}"
    )
    part_names = sorted(
        (name for name in folder.names() if name.startswith("part-")),
        key=lambda name: (len(name), name),
    )
    return [folder / name for name in part_names if (folder / name).size()]


def write_document(
    target: Location, scalars: Mapping[str, object], arrays: Mapping[str, DataFrame]
) -> None:
    """Atomically replace ``target`` with the document. Each array preserves its DataFrame's sort order."""
    scratch_dir = Location(target.spark, new_scratch_path(target.spark))
    try:
        write_actions = {
            name: partial(_write_record_parts, df, scratch_dir / name)
            for name, df in arrays.items()
        }
        part_files = run_concurrently(target.spark, write_actions)
        with target.publishing() as writer:
            writer.write(json.dumps(scalars, indent=2).removesuffix("\n}"))
            for name, files in part_files.items():
                writer.write(f",\n  {json.dumps(name)}: [")
                for position, file in enumerate(files):
                    writer.append_file(file, skip_bytes=0 if position else len(","))
                writer.write("\n  ]" if files else "]")
            writer.write("\n}\n")
    finally:
        scratch_dir.remove()


def read_flattened_document(
    source: Location, sections_by_first_field: Mapping[str, str]
) -> DataFrame:
    """Read a document written by ``write_document`` and flatten it to one row per leaf value.

    The scalars form the 'summary' section at position 0; records are numbered from 1. The file is split
    at the start of each record, which is unambiguous because JSON strings cannot contain raw line
    breaks. A record is assigned to its section by the name of its first field.
    """
    chunks_df = source.spark.read.text(source.path, lineSep=f"{_RECORD_INDENT}{{")
    text = chunks_df.value
    is_summary = text.startswith("{")
    summary_json = F.concat(
        F.regexp_extract(text, r'(?s)\A(.*?),\n  "[^"]*": \[', 1), F.lit("}")
    )
    record_json = F.concat(
        F.lit("{"), F.substring_index(text, f"{_RECORD_INDENT}}}", 1), F.lit("}")
    )
    section_map = F.create_map(
        *(F.lit(name) for pair in sections_by_first_field.items() for name in pair)
    )
    objects_df = chunks_df.select(
        F.when(is_summary, "summary")
        .otherwise(section_map[F.regexp_extract(text, '"([^"]*)"', 1)])
        .alias("section"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("place"),
        F.when(is_summary, summary_json).otherwise(record_json).alias("object"),
    )
    numbered_df = with_running_sums(
        objects_df, ["section"], ["offset", "place"], records=F.lit(1)
    )
    leaves_df = numbered_df.select(
        "section",
        F.when(numbered_df.section == "summary", 0)
        .otherwise(numbered_df.records_before + 1)
        .cast("int")
        .alias("position"),
        F.explode(F.parse_json("object").cast("map<string, variant>")).alias(
            "field", "value"
        ),
    )
    is_string = F.schema_of_variant("value") == "STRING"
    return leaves_df.select(
        "section",
        "position",
        "field",
        F.when(is_string, leaves_df.value.cast("string")).alias("text_value"),
        F.when(~is_string, leaves_df.value.cast("double")).alias("number_value"),
    )
