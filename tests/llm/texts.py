"""Synthetic test texts and reference implementations for validating the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pe", "dü", "an", "sté")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "a\x00b \x0b c\x0cd",
    "naïve café 😀 日本語",
    "x" * 70_000,
    "\n\nx\n \nx\n",
)


def make_random_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_prose(seed: int, n_words: int = 120) -> str:
    """Generate synthetic prose with ten words per sentence and four sentences per line."""
    words = make_random_words(seed, n_words)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def make_spam(seed: int) -> str:
    """Generate one of three kinds of spam, selected by `seed`."""
    words = make_random_words(seed, 120)
    return (" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper())[seed % 3]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
