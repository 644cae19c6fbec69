"""Duplicate search against plain all-pairs and all-windows versions on small rows."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pytest

from almanac.llm.linededup import without_repeated_lines
from almanac.llm.minhash import near_duplicates
from almanac.llm.substrings import WINDOW, without_repeated_passages
from almanac.llm.vectors import near_vectors
from almanac.session import ship_package
from tests.llm.rows import SCHEMA, documents, groups


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    return spark.createDataFrame(documents(), SCHEMA).repartition(5)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int) -> frozenset:
    words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, size):
    sets = [(r.doc_id, shingles(r.text, size)) for r in docs.collect()]
    own = [x for x in sets if x[0] is not None and x[1]]
    links = [(a, b) for (a, x), (b, y) in itertools.combinations(own, 2) if 100 * len(x & y) >= 80 * len(x | y)]
    part = groups(links)
    wanted = Counter((i, len(x), part.get(i, i), part.get(i, i) == i) for i, x in sets if i is not None)
    found = near_duplicates(docs, size=size).collect()
    assert Counter(tuple(r) for r in found if r.doc_id is not None) == wanted
    assert all(r.component_id is None and r.kept for r in found if r.doc_id is None)
    assert len(found) == len(sets)


def test_repeated_passages_equal_all_windows(docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    seen, wanted = set(), Counter()
    for r in rows:
        words, gone = split(r.text), set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            gone |= set(range(i, i + WINDOW)) if window in seen else set()
            seen.add(window)
        wanted[r.doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)] += 1
    found = without_repeated_passages(docs.where("doc_id is not null"))
    assert Counter(map(tuple, found.collect())) == wanted
    assert sum(n for *_, n in wanted) > 6 * 45
    assert without_repeated_passages(docs).count() == docs.count()


def test_repeated_lines_equal_all_runs(docs):
    ids = Counter(r.doc_id for r in docs.collect())
    one = docs.where(docs.doc_id.isin([i for i, n in ids.items() if i is not None and n == 1]))
    passage, short = " ".join(f"p{i}" for i in range(25)), " ".join(f"q{i}" for i in range(12))
    breaks = ["Title one\n\n\n\nBody one", "Title two\n\n\n\nBody two", "k1\n\nk2\n \n\nk3\nk4", "k0\n\nk1\n\nk2\n \n\nk3\n\nk5", "k1\nk2\nk3"]
    texts = [f"a\n{passage}\nb\n{short}\n{short} r", f"c\n{passage}\nb\nd", passage, f"{short}\ne", f"{short}\n{short} r", f"f\n{passage}", "b\n" + passage]
    one = one.unionByName(docs.sparkSession.createDataFrame([(9000 + i, t) for i, t in enumerate(texts + breaks)], "doc_id long, text string"), allowMissingColumns=True)
    seen, wanted = set(), {}
    for r in sorted(one.collect(), key=lambda r: r.doc_id):
        lines, gone = (r.text.split("\n") if r.text is not None else []), set()
        for i, j in itertools.combinations(range(len(lines) + 1), 2):
            run = tuple(x for x in lines[i:j] if split(x))
            if not split(lines[i]) or not split(lines[j - 1]):
                continue
            if len(run) >= 3 or sum(len(split(x)) for x in run) >= 20:
                gone |= set(range(i, j)) if run in seen else set()
                seen.add(run)
        text = None if r.text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        wanted[r.doc_id] = (text, len(gone))
    found = without_repeated_lines(one)
    assert {r.doc_id: (r.text, r.n_lines_removed) for r in found.collect()} == wanted
    assert sum(n for _, n in wanted.values()) >= 25
    assert [wanted[9000 + i][0] for i in range(len(texts))] == ["\n".join(x) for x in (texts[0].split("\n"), "cd", "", [short, "e"], "", "f", "b")]
    assert [wanted[9000 + len(texts) + i][0] for i in range(len(breaks))] == [*breaks[:3], "k0\n\n\nk5", ""]
    whole = without_repeated_lines(docs)
    assert whole.count() == docs.count()
    assert whole.columns[: len(docs.columns)] == docs.columns


def test_long_lines_without_blanks_count_as_long(spark):
    line = "".join(chr(0x4E00 + i) for i in range(60))
    found = without_repeated_lines(spark.createDataFrame([(1, f"a\n{line}"), (2, f"{line}\nb")], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: f"a\n{line}", 2: "b"}


def test_near_vectors_equal_all_pairs(spark):
    ship_package(spark)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 64))
    near = np.repeat(base, 8, axis=0) + 0.22 * rng.standard_normal((320, 64)) * rng.random((320, 1))
    rows = [(int(i), x.tolist()) for i, x in enumerate(np.concatenate([base, near, near[:5] * 1e-200]))]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63]
    table = spark.createDataFrame(rows + [(1000 + i, x) for i, x in enumerate(odd)] + [(None, rows[0][1])], "vec_id long, embedding array<double>")
    found = near_vectors(table.selectExpr("*", "'x' as component", "1 as id").repartition(3)).collect()
    v = np.array([x for _, x in rows])
    v /= np.abs(v).max(axis=1, keepdims=True)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    links = [(int(a), int(b)) for a, b in np.argwhere(np.triu(v @ v.T >= 0.95, 1))]
    count, part = Counter(x for link in links for x in link), groups(links)
    wanted = {i: (count[i], part.get(i, i), part.get(i, i) == i) for i in [*range(len(rows)), *range(1000, 1000 + len(odd))]}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found if r.vec_id is not None}
    # The filters are random: nearly every link must be found, and none may be made up.
    assert sum(n for n, *_ in got.values()) >= 0.98 * 2 * len(links)
    assert all(got[i][0] <= wanted[i][0] for i in wanted)
    assert np.mean([got[i] == wanted[i] for i in wanted]) > 0.97
    assert [(r.n_links, r.component_id, r.kept) for r in found if r.vec_id is None] == [(0, None, True)]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (near_duplicates(none), without_repeated_passages(none), without_repeated_lines(none)):
        assert result.count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
