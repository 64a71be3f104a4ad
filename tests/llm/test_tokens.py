from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from smeltery.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER, vocabulary_path
from smeltery.llm.tokens import Encoder

SPACES_AND_MARKS = map(chr, [0x1C, 0x85, 0xA0, 0x301, 0x1680, 0x2003, 0x205F, 0x3000])
TEXT_FRAGMENTS = [
    *"aZé1      .,\n\t\r'!Σİ日😀\0\x7f",
    *SPACES_AND_MARKS,
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def loaded(name):
    path = vocabulary_path(name)
    return Tokenizer.from_file(path), Encoder(Path(path).read_text(encoding="utf-8"))


def assert_same_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.documents(pa.array(texts), 1)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert loaded(name)[1].by_word
    assert_same_ids(*loaded(name), texts)


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(tokenizer, Encoder(tokenizer.to_str()), ["One, two.\nThree", ""])
