from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from recoup.llm.words import WordCache


def byte_ids(words: pa.Array) -> pa.ListArray:
    return pa.array(map(list, words.to_pylist()), pa.list_(pa.int32()))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("ab é.\n"), min_size=1)), st.sampled_from([64, 1 << 20])
)
def test_token_ids_are_independent_of_cache_state(batches, cache_bytes):
    cache = WordCache(byte_ids)
    with patch("recoup.llm.words.CACHE_BYTES", cache_bytes):
        for texts in batches:
            assert cache.encode(pa.array(texts)).to_pylist() == [
                list(text.encode()) for text in texts
            ]


def test_cached_word_is_not_encoded_again():
    encoder_calls = []
    cache = WordCache(
        lambda words: encoder_calls.append(words.to_pylist()) or byte_ids(words)
    )
    for text in ("one two two", "one three two", " two three"):
        cache.encode(pa.array([text]))
    assert encoder_calls == [[b"one", b" two"], [b" three"]]
