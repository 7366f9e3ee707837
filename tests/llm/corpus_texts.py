"""Invented texts for the tests."""

from __future__ import annotations

import random


def words(n: int, seed: int) -> str:
    """Invented text of ``n`` words, nearly all distinct."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(n))
