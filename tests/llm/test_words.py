"""Test vectorized text tokenization and hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.batches import slice_batches
from tallyard.llm.words import TokenizedTexts

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "b" * 17, "é", "\x00", " ", "\n", " "])).map("".join)
)


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS)
def test_tokens_match_bytes_split_and_hash_consistently_without_collisions(texts):
    tokenized = TokenizedTexts.split(pa.array(["skipped", *texts]).slice(1))
    expected = [text.encode().split() for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.spaced()[0] == b" " + b" ".join(all_words) + b" "
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_slice_batches_keeps_all_rows_and_does_not_split_long_texts():
    batch = pa.record_batch({"text": ["aa", "bb", "", "c" * 9, "d"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch, batch.slice(0, 0)], n_bytes=4)
    ]
    assert slices == [["aa", "bb"], ["", "c" * 9], ["d"]]
