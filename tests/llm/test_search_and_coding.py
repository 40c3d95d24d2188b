"""Ranked search, hard negatives and byte-level coding against plain versions, on made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_text_operators import LOWER, corpus, docs, empty, needs_tokenizers
from tierwise.llm.hard_negatives import mine_hard_negatives
from tierwise.llm.ranked_search import rank_documents

__all__ = ["docs", "empty"]


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def full_ranking(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    held = {i: Counter(terms(text)) for i, text, *_ in rows}
    df = Counter(t for c in held.values() for t in c)
    n, total = sum(map(bool, held.values())), sum(c.total() for c in held.values())
    out = []
    for item, text in queries:
        score = Counter()
        for t in terms(text):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            for i, c in held.items():
                if t in c:
                    score[i] += weight * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * c.total() * n // total)))
        best = sorted((-s, i) for i, s in score.items() if s > 0)[:k]
        out += [(item, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("query_bytes", [1 << 20, 300])
def test_search_equals_a_full_ranking(docs, empty, query_bytes):
    r = random.Random(2)
    rows = corpus()
    whole = [t for _, t, *_ in rows if t]
    queries = [(i, " ".join(r.choice(whole).split()[:r.randint(1, 40)])) for i in range(30)]
    queries += [(90, None), (91, ""), (92, "unheard of"), (93, "X x x"), (None, whole[3]), (94, "日本語 one")]
    asked = docs.sparkSession.createDataFrame([(*q, "s") for q in [*queries, queries[0]]], "item_id long, text string, doc_id string")
    got = rank_documents(docs, asked, k=5, query_bytes=query_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == full_ranking(rows, queries, 5)


def test_search_without_documents_or_queries(docs, empty):
    asked = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert rank_documents(empty, asked).count() == 0
    assert rank_documents(docs, asked.limit(0)).count() == 0
    assert rank_documents(docs.withColumn("text", F.lit("--")), asked).count() == 0


def test_search_skips_blocks_below_the_scores_found():
    from tierwise.llm.ranked_search import Best, Queries, Shard

    r = np.random.default_rng(4)
    of = [np.sort(r.choice(50, 8, replace=False)) for _ in range(3000)]
    impacts = r.integers(1, 100, 8 * 3000)
    impacts[:80] += 1000
    query = Queries(np.zeros(6, np.int64), np.arange(6), np.array([1, 1, 2, 1, 1, 3]), 1, 50)
    shard, best = Shard(np.arange(3000), np.arange(3001) * 8, np.concatenate(of), impacts, query), Best(5)
    shard.search(0, best)
    asked = np.zeros(50, np.int64)
    asked[:6] = query.times
    scores = [int((asked[t] * impacts[8 * i:8 * i + 8]).sum()) for i, t in enumerate(of)]
    order = sorted(range(3000), key=lambda i: (-scores[i], i))[:5]
    assert (best.ids.tolist(), best.scores.tolist()) == (order, [scores[i] for i in order])
    assert len(shard.blocks) < 6


def all_triples(rows: list[tuple], anchor) -> list[tuple]:
    v = {i: [math.floor(256 * x) for x in e] for i, e, _ in rows}
    label = {i: k for i, _, k in rows}
    out = []
    for a in filter(anchor, v):
        score = {i: sum(x * y for x, y in zip(v[a], e)) for i, e in v.items() if i != a and len(e) == len(v[a])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:5]:
            fit = [i for i in order if label[i] != label[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit, 1)]
    return sorted(out)


def test_hard_negatives_equal_all_pairs(spark):
    r = np.random.default_rng(7)
    v = r.normal(size=(900, 6)) * r.choice([0.01, 1, 40], (900, 1))
    v[300:330], v[400:420], v[500] = v[0], v[50] * 0.9, 0
    rows = [(i, x.tolist(), int(k)) for i, (x, k) in enumerate(zip(v, r.integers(0, 4, 900)))]
    rows += [(1000 + i, [float(i), 1.0], i % 2) for i in range(12)]
    rows += [(2000, [3e5] * 6, 1), (2001, [3e5] * 6, 1), (2002, [2e5] * 6, 2)]
    odd = [(5000, None, 1), (5010, [float("nan")] * 6, 1), (5020, [None] * 6, 1), (5030, [float("inf")] * 6, 1), (5040, [1.0] * 6, None),
           (None, [1.0] * 6, 1), (5050, [1e300] * 6, 1), (5060, [], 1)]
    table = spark.createDataFrame([(*x, "a") for x in rows + odd + rows[:1]], "vec_id long, embedding array<double>, label int, shard string")
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, shard_rows=250)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = all_triples(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected
    assert len(expected) > 300 and any(a == 2000 for a, *_ in expected) and any(1000 <= a < 1012 for a, *_ in expected)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(None).cast("boolean")).count() == 0


def test_score_bounds_hold_and_leave_out_far_blocks():
    from tierwise.llm.hard_negatives import Shard

    r = np.random.default_rng(3)
    centres = r.normal(size=(12, 16)) * 300
    v = np.floor(centres[r.integers(0, 12, 2000)] + r.normal(size=(2000, 16)) * 20)
    shard = Shard(np.arange(2000), np.zeros(2000, np.int64), v)
    low, high = shard.bounds(v[:50], np.sqrt((v[:50] ** 2).sum(1)))
    score = v[:50] @ shard.v.T
    assert np.all(np.minimum.reduceat(score, shard.begins, axis=1) >= low)
    assert np.all(np.maximum.reduceat(score, shard.begins, axis=1) <= high)
    assert np.mean(high < 0.5 * score.max(1)[:, None]) > 0.3


@needs_tokenizers
def test_byte_pairs_equal_the_library(spark, docs, empty):
    from tokenizers import Tokenizer

    from tierwise.llm.byte_pairs import TOKENIZER_FILE, encode_bytes

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    r = random.Random(1)
    odd = ["<|endoftext|>", "a<|endoftext|>b  ", "'sIt's\n\n  x", "a" * 30000, "ab" * 3000 + " " * 500 + "x", "՘꟎ x", "𝔘\x00\x1c\x85　y", "\r\n\t x"]
    odd += ["".join(chr(r.choice([r.randrange(0xD800), r.randrange(0xE000, 0x110000), r.randrange(128), 32])) for _ in range(200)) for _ in range(100)]
    more = docs.select("doc_id", "text", "label").union(spark.createDataFrame([(10000 + i, t, 1) for i, t in enumerate(odd)], "doc_id long, text string, ids long"))
    texts = {x.doc_id: x.text or "" for x in more.collect()}
    rows = encode_bytes(more).collect()
    assert len(rows) == len(texts)
    for x in rows:
        ids = library.encode(texts[x.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(x.ids, "<u4").tolist() == ids
        assert x.decoded == library.decode(ids, skip_special_tokens=False) == texts[x.doc_id]
    assert encode_bytes(empty).count() == 0
