"""Synthetic text samples for tests."""

from __future__ import annotations

import random

_SYLLABLES = "ba de fi go lu ma ne or pi ra so tu ve wi".split()


def prose(n_words: int, seed: int = 0) -> str:
    """Generate text from random pseudowords, with a stop word in every fourth position."""
    rng = random.Random(seed)
    return " ".join(
        (
            "".join(rng.choices(_SYLLABLES, k=3))
            if i % 4
            else rng.choice(["the", "of", "and", "to"])
        )
        for i in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}at{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "Ünï çödé 𝒳 漢字\u00a0no\u2003break \x00 <|endoftext|>\n\nend  "),
    (6, prose(60)),
    (6, prose(60)),
    (7, prose(60)),
    (None, prose(30, seed=1)),
    (-(2**62), prose(60_000, seed=2)),
]
