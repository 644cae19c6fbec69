"""Decontamination, tokenization and sharding against plain versions on small rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

from almanac.llm.decontamination import benchmark_hits, without_benchmark
from almanac.llm.pieces import with_ids_and_text
from almanac.llm.sharding import assign_shards, write_shards
from almanac.session import ship_package
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    return spark.createDataFrame(documents(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def items(spark, docs):
    texts = [r.text for r in docs.where("length(text) between 200 and 600").orderBy("doc_id", "text").limit(8).collect()]
    rows = [(f"item{i}", " ".join(t.upper().split()[3:20])) for i, t in enumerate(texts)]
    rows += [("short", "w1, w2"), ("blank", " - "), ("null", None), (None, "The of"), ("again", rows[0][1]), ("absent", "no such words " * 9)]
    return spark.createDataFrame(rows, "item_id string, text string").withColumn("window", F.lit(1))


def words(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]


def test_benchmark_hits_equal_all_windows(docs, items):
    windows = defaultdict(set)
    for r in items.collect():
        own = words(r.text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(r.item_id)
    lengths = {len(w) for w in windows}
    wanted = Counter()
    for r in docs.collect():
        own, hit, names = words(r.text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names |= windows[tuple(own[i : i + n])]
        wanted[r.doc_id, len(own), tuple(sorted(hit)), tuple(sorted(names - {None}))] += 1
    found = benchmark_hits(docs, items).collect()
    assert Counter((r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids)) for r in found) == wanted
    clean = sum(n for (_, _, hit, _), n in wanted.items() if not hit)
    assert 0 < clean < len(found)
    left = without_benchmark(docs, items)
    assert left.count() == clean
    assert left.columns == docs.columns
    assert without_benchmark(docs, items.limit(0)).count() == docs.count()
    assert benchmark_hits(docs.limit(0), items).count() == 0


def test_ids_and_text_equal_the_tokenizer_library(docs, data_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    real = docs.sparkSession.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    rows = docs.select("doc_id", "text").unionByName(real)
    wanted = Counter()
    for r in rows.collect():
        ids = library.encode(r.text or "", add_eos=True)
        wanted[r.doc_id, tuple(ids), library.decode(ids)] += 1
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in with_ids_and_text(rows).collect()) == wanted
    assert with_ids_and_text(docs.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [500, 5_000, 10_000_000])
def test_shards_fit_and_only_full_ones_are_split(docs, limit, scratch):
    rows = assign_shards(docs, limit)
    found = rows.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r.doc_id, r.text) for r in docs.collect())
    size = Counter()
    for r in found:
        assert r.n_bytes == len((r.text or "").encode())
        size[r.shard] += r.n_bytes
    plain = {s: n for s, n in size.items() if set(s) <= {"0", "1"}}
    assert all(n <= limit for s, n in size.items() if not s.startswith("big-"))
    assert all(n > limit for s, n in size.items() if s.startswith("big-"))
    assert not any(a != b and b.startswith(a) for a in plain for b in plain)
    if limit == 5_000:
        write_shards(rows, f"{scratch}/shards")
        assert docs.sparkSession.read.parquet(f"{scratch}/shards").count() == len(found)
    assert assign_shards(docs.limit(0), limit).count() == 0


def test_shards_of_equal_rows_fit(spark):
    """Four hundred equal rows, more than a shard may hold, beside others."""
    rows = [(1, "x" * 50)] * 400 + [(None, "y" * 30)] * 100 + [(i, "z" * (i % 90)) for i in range(2, 200)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), 1000).collect()
    size = Counter()
    for r in found:
        size[r.shard] += r.n_bytes
    assert len(found) == len(rows)
    assert max(size.values()) <= 1000
    assert len(size) < 80
