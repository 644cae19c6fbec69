"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from almanac.llm.phrases import collocations


def plain_collocations(rows, least, share, best):
    """All phrases counted one by one; a row for each of the best ones."""
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    count[lang][tuple(words[i : i + size])] += 1
    out = []
    for lang, seen in count.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = set()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    part = p[i : i + size]
                    if 100 * a >= share * seen[part]:
                        inside.add(part)
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(2000000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made_up_texts(seed=1):
    """Rows made up for the test: few words, so that phrases repeat, with odd blanks and punctuation."""
    rng = random.Random(seed)
    words = ["Ab", "ab", "cd", "é", "naïve", "x1", "of", "the", "語", "\x00"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " ", " \x0b"]
    rows = [(lang, "".join(rng.choice(words[: rng.randint(1, 10)]) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))) for lang in ("en", "de", None) * 40]
    rows += [("en", "new york city hall opens. " * 9)] * 3 + [("en", None), ("fr", ""), ("fr", " \t. "), ("und", "the ab cd the ab cd"), ("", "ab cd " * 20)]
    return rows


def test_collocations_equal_plain_counts(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "lang string, text string, n long, phrase string").repartition(5)
    for least, share, best in ((1, 80, 2000), (5, 80, 50), (9, 100, 2000)):
        found = collocations(docs, least, share, best)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, share, best)


def test_no_texts_give_no_collocations(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).count() == 0
