"""Invented documents for the corpus operators' tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, row int, shard int, n_words string"

ODD = [None, "", "  \t\n ", "one", "One TWO", "x", "é ü 漢字 🙂 ~", "a\x00b", "the end\n", "\n\n\n\n", "word " * 30_000]


def documents(seed: int = 1, count: int = 60) -> list[tuple]:
    """Rows of ``SCHEMA``: random texts, near and exact copies, shared passages and lines, odd texts, missing and repeated ids.

    The columns after ``n_chars`` have names that the operators use themselves.
    """
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["The", "the", "of", "Straße", "ÉTÉ"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, lines = text(45), "\n".join(text(4) for _ in range(5))
    texts = [text(rng.randrange(1, 150)) for _ in range(count)]
    for i in range(0, count, 4):
        words = texts[i].split(" ")
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(changed))
    texts += [f"{text(9)} {passage} {text(9)}" for _ in range(6)] + [f"{text(5)}\n{lines}\n{text(5)}" for _ in range(6)]
    texts += [texts[0]] * 5 + [f"{passage} {passage}"] + ODD
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (rows[5][0], "another text of the same id"), (None, texts[6]), (None, None)]
    return [(i, t, "en", None, None if t is None else len(t), "c", 1, 2, "n") for i, t in rows]


def groups(links: list[tuple]) -> dict:
    """The smallest id reachable for every id in ``links``."""
    root: dict = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}
