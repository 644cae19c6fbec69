"""Searches against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from almanac.llm import nearest, search as texts
from almanac.llm.nearest import top_products
from almanac.llm.search import search


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)


def plain_search(docs, items, best):
    held = {i: Counter(terms(t)) for i, t in docs if i is not None and terms(t)}
    count, total = len(held), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for doc, c in held.items():
            m = 100 - 25 + (25 * sum(c.values()) * count) // total
            weight = lambda t: math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("room", [1 << 24, 600])
def test_search_equals_plain_scores(spark, monkeypatch, room):
    monkeypatch.setattr(texts, "CELLS", room)
    rng = random.Random(3)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)] + ["É", "The", "the", "naïve", "語"]
    # Texts made up for the test, with equal ones, blank ones and missing ids.
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 80)))) for i in range(700)]
    docs += [(1000 + i, docs[i % 9][1]) for i in range(90)] + [(2000, None), (2001, "?! "), (None, "the the w1"), (2002, "w1 " * 5000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(25)]
    items += [items[0], (100, None), (101, " - "), (102, "nowhere else"), (103, "the THE the-w1 w1")]
    table = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, score long, item string").repartition(3)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    found = search(table, wanted, best=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items, 20)
    assert search(table.limit(0), wanted).count() == 0
    assert search(table, wanted.limit(0)).count() == 0


def test_search_reads_part_of_the_lists():
    """With one telling term, the leaders are known long before the lists end."""
    import pyarrow as pa

    rng = np.random.default_rng(0)
    size = 20_000
    counts = [[int(x)] for x in rng.integers(1, 50, size)]
    rows = pa.table({"doc_id": range(size), "length": [60] * size, "terms": pa.array([[0]] * size, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int32()))})
    block = texts.Block(rows, 1, size, 60 * size)
    leaders = texts.Leaders(1, 20)
    assert block.search(np.array([0]), np.array([7]), leaders, 0) < size / 10


def plain_products(rows, queries, best):
    usable = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and usable(v)]
    out = []
    for q, v in whole:
        if q in queries:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q and len(w) == len(v))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 37])
def test_top_products_equal_plain_products(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK", block)
    rng = np.random.default_rng(5)
    rows = [(i, rng.standard_normal(12).tolist()) for i in range(400)]
    rows += [(500 + i, rows[i % 7][1]) for i in range(60)] + [(600 + i, [0.5, -0.25, float(i)]) for i in range(5)]
    rows += [(700, None), (701, []), (702, [1.0] * 11 + [None]), (703, [math.nan] * 12), (704, [math.inf] * 12), (705, [0.0] * 12), (None, [1.0] * 12)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int").repartition(3)
    queries = vectors.where("vec_id % 20 = 0 or vec_id > 600")
    asked = {i for i, _ in rows if i is not None and (i % 20 == 0 or i > 600)}
    found = top_products(vectors, queries)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_products(rows, asked, 10)
    assert top_products(vectors.limit(0), queries).count() == 0
    assert top_products(vectors, queries.limit(0)).count() == 0
