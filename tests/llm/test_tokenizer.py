"""Tests that segment caching produces the same token IDs as uncached tokenization."""

import json

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm.queries import load_byte_tokenizer
from farelake.llm.segments import SegmentCache
from farelake.llm.tokenizer import DocumentTokenizer, vocabulary_path

TEXT_FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\x85\x1c.,!?'<1é漢😀",
    "  ",
    "\n\n",
    "it",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.text(max_size=8)
    | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)
TOKENIZER = load_byte_tokenizer()


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=500, deadline=None, database=None)
@given(texts=TEXTS)
def test_token_ids_match_whole_text_encoding(plain_ids, texts):
    assert encode_texts(TOKENIZER, texts) == list(map(plain_ids, texts))


# Deliberately malformed UTF-8: invalid bytes and truncated multi-byte sequences.
@settings(deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from([b"it", b" ", b"\n", b".", b"\xff", b"\xc3", b"\xe6\xbc"])
    )
)
def test_invalid_utf8_is_encoded_as_replacement_character(plain_ids, parts):
    text = b"".join(parts)
    ids, _ = TOKENIZER.encode(pa.array([text]).view(pa.string()))
    assert ids.tolist() == plain_ids(text.decode(errors="replace"))


def test_other_pre_tokenizers_fall_back_to_whole_text_encoding():
    prefix_space_config = json.loads(TOKENIZER.definition)
    prefix_space_config["pre_tokenizer"]["add_prefix_space"] = True
    for definition in (
        json.dumps(prefix_space_config),
        vocabulary_path("word_bpe_49k.json").read_text(),
    ):
        text = "Two words,\nAND more."
        expected = (
            Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
        )
        assert encode_texts(DocumentTokenizer(definition, end_id=7), [text]) == [
            [*expected, 7]
        ]


def test_cache_encodes_each_segment_once_until_full():
    for capacity, expected_segments in ((1_000, ["a", " bb"]), (10, ["a", " bb"] * 2)):
        encoded_segments = []

        def fake_encode(segments, encoded_segments=encoded_segments):
            encoded_segments += segments
            return [[len(segment)] for segment in segments]

        cache = SegmentCache(lambda data: data == ord(" "), fake_encode, capacity)
        for _ in range(2):
            assert cache.encode(pa.array(["a bb bb", None, "a"])).to_pylist() == [
                [1, 3, 3],
                [],
                [1],
            ]
        assert encoded_segments == expected_segments
