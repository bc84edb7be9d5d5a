import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tillwatch.llm import arrays

TEXTS = st.lists(
    st.none() | st.text("ab\0é \n", max_size=40) | st.text(max_size=20), max_size=8
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    sliced = pa.array(["skipped text", *texts], pa.string())[1:]
    hashes, text_indices = arrays.word_hashes(sliced, arrays.NOT_SPACE)
    words = [word for text in texts for word in split_words(text)]
    assert text_indices.tolist() == [
        i for i, text in enumerate(texts) for _ in split_words(text)
    ]
    assert (
        len(set(words))
        == len(set(hashes.tolist()))
        == len(set(zip(words, hashes.tolist())))
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 4))
def test_ngrams_do_not_cross_text_boundaries(texts, size):
    hashes, text_indices = next(
        arrays.ngrams(
            *arrays.word_hashes(pa.array(texts, pa.string()), arrays.NOT_SPACE), size
        )
    )
    ngrams = [
        ngram
        for text in texts
        for ngram in zip(*(split_words(text)[offset:] for offset in range(size)))
    ]
    assert len(text_indices) == len(ngrams)
    assert (
        len(set(ngrams))
        == len(set(hashes.tolist()))
        == len(set(zip(ngrams, hashes.tolist())))
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 300))
def test_chunk_slices_cover_each_text_exactly_once(texts, max_bytes):
    slices = arrays.chunk_slices(pa.array(texts, pa.string()), max_bytes)
    assert [text for chunk in slices for text in texts[chunk]] == texts


@hypothesis_settings
@given(st.text())
def test_fold_preserves_text_length(text):
    assert len(arrays.fold(pa.array([text]))[0].as_py()) == len(text)


def test_hash_lookup_finds_exactly_the_indexed_hashes():
    hashes = arrays.splitmix64(np.arange(100_000, dtype=np.uint64))
    lookup = arrays.HashLookup(np.sort(hashes[::100]))
    positions, lookup_indices = lookup.find(hashes)
    assert positions.tolist() == list(range(0, 100_000, 100))
    assert np.array_equal(lookup.hashes[lookup_indices], hashes[::100])
