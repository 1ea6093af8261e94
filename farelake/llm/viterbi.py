"""Streaming Viterbi segmentation of a text into the pieces of a SentencePiece vocabulary."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

# Out-of-vocabulary characters score this much lower than the least likely piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18


class StreamingViterbi:
    """Finds the best path through the piece lattice, buffering only the unresolved suffix.

    Each character boundary has one backpointer: the last piece of the best path to it. For a
    unigram model, the best path has the highest total score. For a BPE model (`merges`), scores
    only set merge priority, and the best path is the one where applying BPE to each adjacent pair
    of pieces reproduces that pair. This path is unique and matches the result of applying BPE to
    the whole text.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self.window = max(map(len, scores), default=1)
        self._scores, self._merges = scores, merges
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merge_into_themselves)
        # Map each prefix of a piece to its suffixes that are themselves pieces, longest first.
        prefixes = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        self._endings = {
            text: (
                *(text[i:] for i in range(len(text) - 1) if text[i:] in scores),
                text[-1],
            )
            for text in prefixes
        }

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces as they become final. Each unknown character is a separate piece.

        Future pieces can only start within the last `window` boundaries. Every `window` characters,
        the survivor paths are traced back from those boundaries to their convergence point, and
        all pieces before it are yielded and dropped from the buffer.
        """
        suffixes = self._endings
        is_valid_pair = self._stay_apart
        backpointers = [""]
        path_scores = [0.0]
        prefix = ""
        for num_read, character in enumerate(characters, 1):
            prefix += character
            while prefix and prefix not in suffixes:
                prefix = prefix[1:]
            candidates = suffixes[prefix] if prefix else (character,)

            if self._merges:
                for piece in candidates:
                    if is_valid_pair(backpointers[-len(piece)], piece):
                        break
            else:
                piece = max(
                    candidates,
                    key=lambda candidate: self._total(path_scores, candidate),
                )
                path_scores.append(self._total(path_scores, piece))
            backpointers.append(piece)

            if num_read % self.window == 0:
                converged_at = _find_convergence_point(
                    backpointers, survivors=len(prefix) + 1
                )
                yield from _backtrack(backpointers, converged_at)
                del backpointers[:converged_at], path_scores[: -self.window]
        yield from _backtrack(backpointers, len(backpointers) - 1)

    def _total(self, path_scores: list[float], piece: str) -> float:
        return path_scores[-len(piece)] + self._scores.get(piece, self._unknown_score)

    def _merge_into_themselves(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to `left + right` reproduces the same two pieces."""
        parts = list(left + right)
        get_score = self._scores.get
        while scores := [get_score(a + b, -math.inf) for a, b in pairwise(parts)]:
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])


def _find_convergence_point(backpointers: list[str], survivors: int) -> int:
    """Return the latest boundary shared by the paths to the last `survivors` boundaries."""
    heads = set(range(len(backpointers) - survivors, len(backpointers)))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - len(backpointers[latest]))
    return heads.pop()


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    """Return the pieces on the path from the start of the buffer to `boundary`."""
    pieces = []
    while boundary:
        pieces.append(backpointers[boundary])
        boundary -= len(pieces[-1])
    return pieces[::-1]
