import os
import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm import token_encoder
from tillwatch.llm.token_files import (
    ParquetLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_written_token_ids_match_tokenizer_in_order(
    spark, tmp_path, name, word_by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000, "bb"),
        *(generate_text(seed) for seed in range(40)),
    ]
    rows = [
        (None, "no id", None, None),
        *((7 * i - 50, text, "aa", None) for i, text in enumerate(texts)),
    ]
    rows += [
        (900, "first", "aa", None),
        (900, "second", "aa", None),
        (900, "second", "aa", None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows[::-1]), "shard", "offset"
    )
    path = str(tmp_path / "dataset")
    write_tokens(
        docs_df,
        path,
        tokenizer_file(name),
        end_id=1,
        word_by_word=word_by_word,
        metadata=["lang", "shard"],
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    sequences = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1]
        for row in rows
    ]
    offsets = list(accumulate(map(len, sequences), initial=0))
    expected = [
        (row[0], offset, len(ids), ids, (row[2], "clutter"))
        for row, offset, ids in zip(rows, offsets, sequences)
    ]
    assert read_tokens(spark, path).orderBy("start").collect() == expected
    assert (
        read_token_range(spark, path, offsets[5], offsets[50] + 1)
        .orderBy("start")
        .collect()
        == expected[5:51]
    )
    assert read_token_range(spark, path, offsets[-1], offsets[-1] + 9).collect() == []
    files = sorted(Path(path).glob("tokens/*.parquet"))
    assert (
        len(files) > 1
        and [
            ids
            for file in files
            for ids in pq.read_table(file)["token_ids"].to_pylist()
        ]
        == sequences
    )


def test_per_word_encoding_matches_full_text_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(token_encoder, "_MAX_MEMORY_BYTES", 20_000)
    encoder = token_encoder.TokenEncoder(Path(tokenizer_file()).read_text())
    rng = random.Random(0)
    fragments = [*"aAsé1.,'!  \n\x1c\xa0\u0301Σ汉", "re", "<|endoftext|>"]
    for batch_size in range(60):
        texts = pa.array(
            [
                "".join(rng.choices(fragments, k=rng.randrange(40)))
                for _ in range(batch_size)
            ],
            pa.string(),
        )
        assert [array.tolist() for array in encoder.by_word(texts)] == [
            array.tolist() for array in encoder.whole(texts)
        ]


@pytest.mark.parametrize("change", ["none", "keeps case", "added word"])
def test_alphabetic_word_encoding_matches_tokenizer(change):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    if change == "keeps case":
        tokenizer.normalizer = normalizers.NFC()
    if change == "added word":
        tokenizer.add_tokens(["komi"])
    encoder = token_encoder.TokenEncoder(tokenizer.to_str())
    random_text = "".join(
        random.Random(0).choices([*map(chr, range(0x560)), *" " * 400], k=60_000)
    )
    texts = pa.array(
        [
            generate_text(1, 3000),
            generate_text(2, 900, "bb").title(),
            generate_text(3, 300, "cc").upper(),
            random_text,
            "ΟΔΟΣ",
            "",
        ]
    )
    assert [array.tolist() for array in encoder.by_word(texts)] == [
        array.tolist() for array in encoder.whole(texts)
    ]


def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, capsys, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    path = str(tmp_path / "dataset")
    layout = ParquetLayout(row_group_bytes=100_000, page_bytes=8000, page_documents=20)
    docs_df = documents(spark, [generate_text(seed) for seed in range(1500)])
    write_tokens(docs_df, path, tokenizer_file(), end_id=1, layout=layout)

    footer = pq.read_metadata(next(Path(path).glob("tokens/*.parquet")))
    columns = {
        column.path_in_schema: column
        for column in map(footer.row_group(0).column, range(footer.num_columns))
    }
    assert footer.num_row_groups > 1
    assert "RLE_DICTIONARY" in columns["token_ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )

    read_tokens(spark, path).filter("doc_id = 700").select(
        "start", "n_tokens"
    ).explain()
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,700)" in plan and "token_ids" not in plan
    read_token_range(spark, path, 5000, 6000).explain()
    assert "LessThan(offset,6000)" in capsys.readouterr().out


def test_empty_dataset_can_be_read_but_not_overwritten(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), tokenizer_file(), end_id=1)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_tokens(
            documents(spark, ["new"]), str(tmp_path), tokenizer_file(), end_id=1
        )


def test_per_word_encoding_rejects_tokenizer_that_encodes_whitespace(spark, tmp_path):
    byte_level_path = tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        write_tokens(
            documents(spark, []),
            str(tmp_path),
            byte_level_path,
            end_id=1,
            word_by_word=True,
        )
