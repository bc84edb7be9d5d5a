"""Builders for small test corpora. All texts, including the toxic and low-quality ones, are synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.session import create_literal_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": "ta ko mi ra su ne lo pi da ve zu ho".split(),
    "bb": "sch ung ber ach ein tz ü keit ge lich pf ö".split(),
    "cc": "жи ло ва ни ко ст пр ед ум ка ры це".split(),
}

# Null, empty, blank and very short texts, plus missing or unusual whitespace and multi-byte characters.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n",
        "x",
        "12 34",
        "?!",
        "two Words",
        "nul\0byte inside",
        "w" * 70_000,
    ),
    *(
        "no break spaces\x0bvertical\x0cfeed",
        "İstanbul ΟΔΟΣ é ́𝄞 汉字。 it's <|endoftext|>",
    ),
]


def generate_text(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at zero."""
    return create_documents_df(
        spark, [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    )


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, DOCUMENTS)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("clutter") for name in column_names})
