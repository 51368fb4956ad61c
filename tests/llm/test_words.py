import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starledger.llm.batches import slice_batches
from starledger.llm.hash_filter import BloomFilter
from starledger.llm.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.corpus import alphanumerics_of, get_ngrams, words_of

TEXTS = st.lists(
    st.none()
    | st.text("aAbZ09é😀 \t\n\r\x00\xa0_-", max_size=60)
    | st.text("ab", max_size=40),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex_reference(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    for tokenized, reference_tokenizer in (
        (TokenizedTexts(sliced), words_of),
        (TokenizedTexts(sliced, ALPHANUMERIC), alphanumerics_of),
    ):
        tokens = tokenized.strings().to_pylist()
        assert [
            tokens[start:end]
            for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
        ] == list(map(reference_tokenizer, texts))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_match_iff_shingles_are_equal(texts, shingle_size):
    expected = [
        ngram for text in texts for ngram in get_ngrams(words_of(text), shingle_size)
    ]
    offsets, hashes = TokenizedTexts(pa.array(texts, pa.string())).shingles(
        shingle_size
    )
    assert offsets[-1] == len(hashes) == len(expected)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_slice_batches_preserves_all_rows():
    batch = pa.record_batch({"text": ["x" * 3_000_000, None, *["y" * 1000] * 3000]})
    slices = list(slice_batches([batch]))
    assert len(slices) > 2 and pa.concat_batches(slices) == batch


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    matches = BloomFilter(hashes_df.filter("id < 5000").select("hash")).may_hold(
        hashes_df.toArrow()["hash"].to_numpy()
    )
    assert matches[:5000].all() and np.mean(matches[5000:]) < 0.01
