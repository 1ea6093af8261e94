"""Encode documents with a SentencePiece model and decode token ids back to text."""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farelake.llm.batches import iter_text_bytes, concat_bytes, iter_chunk_slices
from farelake.llm.frames import text_or_empty, with_struct_fields
from farelake.llm.segments import SegmentCache
from farelake.llm.tasks import apply_arrow_udf
from farelake.llm.viterbi import StreamingViterbi

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"


def encode_documents(
    docs: DataFrame,
    model_path: str | Path,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Tokenize each full text with streaming Viterbi, adding `ids` and `n_tokens` columns.

    The ids match SentencePiece's own encoder, though the library is only used to load the model
    and normalise text. With `verify`, the ids are decoded in the same pass and `round_trip`
    indicates whether the result equals the input text. No shuffle is required.

    A null or empty text has no ids. Rows are encoded independently, regardless of other columns.
    Existing columns with the output names are overwritten. Empty input returns no rows.
    """
    model = Path(model_path).read_bytes()
    schema = "ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )

    def encode(texts: pa.Array) -> pa.Array:
        codec, results = _get_codec(model), []
        for row_slice in iter_chunk_slices(texts):
            ids = codec.encode(texts[row_slice])
            columns = {"ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}
            if verify:
                columns["round_trip"] = pc.equal(codec.decode(ids), texts[row_slice])
            results.append(pa.record_batch(columns).to_struct_array())
        return pa.concat_arrays(results)

    return with_struct_fields(
        docs, apply_arrow_udf(encode, schema, text_or_empty(text_col))
    )


def decode_documents(
    df: DataFrame,
    model_path: str | Path,
    ids_col: str = "ids",
    output_col: str = "text",
) -> DataFrame:
    """Decode each array of token ids into `output_col`, overwriting that column if it exists.

    A null or empty array decodes to an empty string. Null and control ids are skipped,
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    model = Path(model_path).read_bytes()

    def decode(id_lists: pa.Array) -> pa.Array:
        return _get_codec(model).decode(id_lists)

    id_lists = F.coalesce(F.col(ids_col).try_cast("array<int>"), F.array())
    return df.withColumn(output_col, apply_arrow_udf(decode, "string", id_lists))


class PieceCodec:
    """Encodes a task's texts as SentencePiece token ids and decodes them back."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surface_forms = []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                surface_forms.append(bytes.fromhex(piece[3:-1]))
                self._byte_ids[ord(surface_forms[-1])] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surface_forms.append(processor.decode([token_id]).encode())
            else:
                surface_forms.append(piece.replace(_SPACE_MARK, " ").encode())
                self._ids[piece] = token_id
        self._surfaces = pa.array(surface_forms, pa.binary())
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""

        # Split between characters that are never adjacent in a piece: all paths converge there.
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        for piece in self._ids:
            piece_bytes = list(piece.encode())
            self._is_cut[piece_bytes[:-1], piece_bytes[1:]] = False

        scores = {
            piece: processor.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        # BPE scores are integer merge ranks, whereas unigram scores are log-probabilities.
        self._viterbi = StreamingViterbi(
            scores, all(map(float.is_integer, scores.values()))
        )
        self._memo = SegmentCache(
            self._cuts, lambda segments: list(map(self._ids_of, segments))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalised = [self._model.normalize(text) for text in iter_text_bytes(texts)]
        ids = self._memo.encode(pa.array(normalised, pa.large_binary()))
        if self._byte_ids:
            return ids
        return pa.array(map(self._one_unknown, ids.to_pylist()), ids.type)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.array((self._text_of(ids.values) for ids in id_lists), pa.string())

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        return self._is_cut.ravel()[byte_pairs]

    def _ids_of(self, segment: str) -> list[int]:
        ids = []
        for piece in self._viterbi.segment(segment):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self._model.unk_id())
        return ids

    def _one_unknown(self, ids: list[int]) -> list[int]:
        """Collapse consecutive unknown token ids into one."""
        unk_id = self._model.unk_id()
        return [
            token_id
            for key, run in groupby(ids)
            for token_id in ([key] if key == unk_id else run)
        ]

    def _text_of(self, ids: pa.Array) -> str:
        token_ids = ids.drop_null().to_numpy()
        in_vocab = (token_ids >= 0) & (token_ids < len(self._surfaces))
        surface_forms = self._surfaces.take(
            np.where(in_vocab, token_ids, self._model.unk_id())
        )
        data, _ = concat_bytes(surface_forms)
        return data.tobytes().decode(errors="replace").removeprefix(self._prefix)


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    """Return a codec cached per Python worker, so later tasks reuse its segment cache."""
    return PieceCodec(model)
