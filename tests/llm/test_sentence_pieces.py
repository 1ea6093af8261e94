"""Tests that streaming Viterbi encoding matches SentencePiece and round-trips through decoding."""

import random
from itertools import cycle, islice, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from farelake.llm import queries
from farelake.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from farelake.llm.tokenizer import vocabulary_path
from farelake.llm.viterbi import StreamingViterbi
from tests.llm.samples import EDGE_CASE_ROWS

MODEL_PATH = vocabulary_path("piece_bpe_32k.model")
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=str(MODEL_PATH))
CODEC = PieceCodec(MODEL_PATH.read_bytes())
TEXT_FRAGMENTS = st.sampled_from([*" \n-=.*a0é▁漢😀", "the", "ing", "ab", "The"])
REPEATED_FRAGMENT_TEXTS = st.lists(
    st.builds(str.__mul__, TEXT_FRAGMENTS, st.integers(1, 70))
).map("".join)


def generate_segmentations(text, pieces):
    if not text:
        yield []
    for piece in filter(text.startswith, pieces):
        yield from (
            [piece, *rest]
            for rest in generate_segmentations(text[len(piece) :], pieces)
        )


def test_sample_corpus_matches_sentencepiece(spark, data_dir, corpus):
    rows = queries.sentence_piece_ids(spark, data_dir).collect()
    assert {r.doc_id: r.ids for r in rows} == {
        n: REFERENCE_PROCESSOR.encode(t) for n, t in corpus.items()
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | REPEATED_FRAGMENT_TEXTS | st.lists(TEXT_FRAGMENTS).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_text_matches_sentencepiece_and_round_trips(texts):
    ids = CODEC.encode(pa.array(texts))
    assert ids.to_pylist() == REFERENCE_PROCESSOR.encode(texts)
    assert CODEC.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_unigram_model_selects_most_likely_segmentation():
    rng = random.Random(0)
    multi_char_pieces = [
        "".join(letters) for n in (2, 3) for letters in product("ab", repeat=n)
    ]
    for _ in range(200):
        scores = {
            piece: -5 * rng.random()
            for piece in ["a", "b", *rng.sample(multi_char_pieces, 6)]
        }
        text = "".join(rng.choices("ab", k=13))
        best_score = max(
            sum(map(scores.get, path)) for path in generate_segmentations(text, scores)
        )
        path = list(StreamingViterbi(scores, merges=False).segment(f"{text}?"))
        assert "".join(path[:-1]) == text and path[-1] == "?"
        assert sum(map(scores.get, path[:-1])) == pytest.approx(best_score)


@pytest.mark.parametrize("merges", [False, True])
def test_yields_pieces_lazily_from_unbounded_input(merges):
    viterbi = StreamingViterbi(
        {"a": -3.0, "b": -3.0, "c": -3.0, "ab": -1.0, "bc": -2.0}, merges
    )
    assert list(islice(viterbi.segment(cycle("abc")), 1_000)) == ["ab", "c"] * 500


def test_edge_case_rows_round_trip(odd_docs):
    encoded_df = encode_documents(odd_docs, MODEL_PATH)
    rows = decode_documents(encoded_df, MODEL_PATH).collect()
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    assert [row.ids for row in rows] == REFERENCE_PROCESSOR.encode(texts)
    assert [(row.text, row.score) for row in rows] == [(text, "x") for text in texts]
    assert (
        decode_documents(
            encode_documents(odd_docs.limit(0), MODEL_PATH), MODEL_PATH
        ).collect()
        == []
    )


def test_decodes_null_special_and_invalid_token_ids(frame):
    hello_ids = REFERENCE_PROCESSOR.encode("hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, None, 2],
        [*hello_ids, -1, 10**6],
        [REFERENCE_PROCESSOR["<0xFF>"]],
    ]
    rows = decode_documents(
        frame("ids array<int>", *zip(id_lists)), MODEL_PATH
    ).collect()
    assert [row.text for row in rows] == ["", "", "hello", "hello ⁇  ⁇ ", "\ufffd"]
