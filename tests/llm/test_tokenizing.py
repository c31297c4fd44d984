import os
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from storegauge.llm import tokenizing
from storegauge.llm.tokenizing import Encoder, Encoding
from tests.llm.corpus import generate_random_text

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x1c\x85\u00a0\u2003\u0301aB7.,'İΣß你🙂",
    "'s",
    "'ll",
    *"0;",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def path(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param)


def encode_texts(encoder, *texts):
    return [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]


@pytest.mark.parametrize("bytes_at_once", [9, 1000])
def test_per_word_encoding_matches_full_text_encoding(path, monkeypatch, bytes_at_once):
    monkeypatch.setattr(tokenizing, "_BYTES_AT_ONCE", bytes_at_once)
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 1000)
    encoder = Encoder(Encoding.from_file(path, 5))
    tokenizer = Tokenizer.from_file(str(path))
    assert encoder.works_by_word

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            max_size=5,
        )
    )
    @example(
        [
            generate_random_text(1, 99),
            "",
            "".join(map("".join, product(EDGE_CASE_FRAGMENTS, repeat=3)))[:3000],
        ]
    )
    def assert_encodings_match(texts):
        reference_encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encode_texts(encoder, *texts) == [
            [*encoding.ids, 5] for encoding in reference_encodings
        ]

    assert_encodings_match()


def test_other_pre_tokenizers_fall_back_to_full_text_encoding(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    encoder = Encoder(Encoding(tokenizer.to_str(), 0))
    assert not encoder.works_by_word
    assert encode_texts(encoder, "a few words") == [
        [*tokenizer.encode("a few words").ids, 0]
    ]


def test_special_tokens_can_be_encoded_as_plain_text(path):
    special_token_id = Tokenizer.from_file(str(path)).token_to_id("<|endoftext|>")
    for as_text in (False, True):
        (ids,) = encode_texts(
            Encoder(Encoding.from_file(path, 0, as_text)), "a <|endoftext|>"
        )
        assert (special_token_id not in ids) == as_text
