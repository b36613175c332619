import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm.batches import chunks, split_terms
from tallyworks.llm.encoding import load_encoder, tokenizer_path
from tests.llm.corpus import generate_text

FRAGMENTS = [*"ab Z,.'s1é\n\r\t\x00\x1f!😀日", "  ", " ", "\x85", " ", "　", "’"]
FRAGMENTS += ["<|endoftext|>", " the", "'ll", "᠎", "«"]
TEXTS_STRATEGY = st.lists(
    st.one_of(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), st.text()
    ),
    min_size=1,
    max_size=5,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_spans_match_reference_tokenizer(name):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = load_encoder(tokenizer_path(name))

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False) for text in texts
        ]
        batches = [pa.record_batch({"text": ["skipped", *texts]}).slice(1)]
        ((_, ids, offsets),) = encoder.encode(batches)
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]

        text_offsets = np.cumsum([0, *map(len, texts)])
        expected_spans = [
            (start + offset, end + offset)
            for e, offset in zip(expected, text_offsets)
            for start, end in e.offsets
        ]
        ((_, actual_spans),) = encoder.spans(batches)
        assert list(zip(*actual_spans)) == expected_spans

    assert_matches_reference()


def test_batched_encoding_preserves_tokens_per_chunk(tokenizer):
    texts = (
        [generate_text(300, seed) * 400 for seed in range(3)]
        + [""] * 40_000
        + ["The end."]
    )
    encoded = list(load_encoder(tokenizer).encode([pa.record_batch({"text": texts})]))
    actual = [
        token_ids.tolist()
        for _, ids, offsets in encoded
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert len(encoded) > 3
    assert actual == [
        encoding.ids for encoding in Tokenizer.from_file(tokenizer).encode_batch(texts)
    ]


def test_chunks_preserve_row_order_and_respect_size_limit():
    texts = ["x" * (n * 37 % 500) for n in range(200)]
    batches = [pa.record_batch({"text": texts[i : i + 30]}) for i in range(0, 200, 30)]
    text_chunks = [chunk["text"].to_pylist() for chunk in chunks(batches, 2000)]
    assert sum(text_chunks, []) == texts
    assert max(len("".join(chunk[:-1])) for chunk in text_chunks) < 2000


def test_split_terms_ignores_case_and_punctuation():
    terms = split_terms(
        pa.array(["skipped", "L’ÉTÉ, n°2!", "", "?!", "日本 go"]).slice(1)
    )
    assert terms.vocabulary.take(terms.codes).to_pylist() == [
        "l",
        "été",
        "n",
        "2",
        "日",
        "本",
        "go",
    ]
    assert terms.offsets.tolist() == [0, 4, 4, 4, 7]
