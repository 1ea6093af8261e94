"""Document tokenization using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from farelake.llm.segments import SegmentCache

# DataFrames store the token ids of a document or sequence as one binary value with this dtype.
ID_TYPE = np.dtype("<u4")

_PUNCTUATION = ".,;:!?"
# UTF-8 lead bytes that never start a whitespace character.
_NON_SPACE_LEAD_BYTES = (*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5))


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentTokenizer:
    """Encodes texts without special tokens and appends `end_id` to each.

    The vocabulary is stored on the instance, so executors need no access to the file. Invalid
    UTF-8 bytes, which Spark allows in strings, are decoded as U+FFFD.
    """

    definition: str = field(repr=False)
    end_id: int = 0

    @classmethod
    def from_file(cls, path: str | Path, end_id: int = 0) -> DocumentTokenizer:
        """Load a tokenizer from a `tokenizers` JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and the offsets that delimit each text."""
        encoded = _memo(self.definition).encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(
            encoded.values.to_numpy().view(ID_TYPE), offsets[1:], self.end_id
        )
        return ids, offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _memo(definition: str) -> SegmentCache:
    """Return this Python worker's segment cache, which is reused across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(segments: list[str]) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(segments, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    return SegmentCache(_make_boundary_finder(tokenizer), encode)


def _make_boundary_finder(tokenizer: Tokenizer) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that marks the positions where a byte-level tokenizer always splits.

    For unsupported tokenizers it marks no boundaries, so texts are encoded whole.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        or any(
            re.search(rf"[\s{_PUNCTUATION}]", token.content) for token in added_tokens
        )
    ):
        return lambda data: np.zeros(len(data), bool)

    byte_values = np.arange(256)
    is_letter = np.isin(byte_values, list(string.ascii_letters.encode()))
    is_punctuation = np.isin(byte_values, list(_PUNCTUATION.encode()))
    is_word_start = np.isin(byte_values, _NON_SPACE_LEAD_BYTES)
    is_word_start[[token.content.encode()[0] for token in added_tokens]] = False

    def find_boundaries(data: np.ndarray) -> np.ndarray:
        current_bytes, next_bytes = data[:-1], data[1:]
        precedes_word = is_word_start[next_bytes]
        is_line_end = (current_bytes == ord("\n")) & precedes_word
        is_boundary = np.zeros(len(data), bool)
        is_boundary[:-1] = is_line_end | (current_bytes == ord(" ")) & precedes_word
        is_boundary[1:] |= (
            is_line_end | is_letter[current_bytes] & is_punctuation[next_bytes]
        )
        return is_boundary

    return find_boundaries
