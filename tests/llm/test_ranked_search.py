"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np

from surplus_spark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs, items, k):
    """Every document's score by the plain formula; documents without an id only count in the statistics."""
    split = [(i, Counter(terms(t))) for i, t in docs]
    split = [(i, c, c.total()) for i, c in split if c]
    total, df = sum(n for *_, n in split), Counter(t for _, c, _ in split for t in c)
    out = []
    for item in {i for i, _ in items}:
        asked, found = {t for i, text in items if i == item for t in terms(text)}, []
        for i, counts, n in split:
            m = 10 + 90 * n * len(split) // total
            score = sum(math.floor(1000 * math.log((2 * len(split) + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in asked if counts[t])
            if score and i is not None:
                found.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]
    return out


def compare(spark, docs, items, k=10):
    # The further columns are named like those of the result.
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], "doc_id long, text string, score string, rank string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in ranked_search.search(table, asked, k).collect()]
    assert sorted(found, key=repr) == sorted(scored(docs, items, k), key=repr)
    return found


def test_search_finds_the_best_documents(spark, monkeypatch):
    pick = random.Random(12)
    words = [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(pick.choices(words, range(1, 41), k=pick.randrange(60)))) for i in range(400)]
    docs += [(1000 + i, docs[i % 5][1]) for i in range(60)] + [(None, "w1 w2"), (7, "w1 W1 w3"), (2000, None), (2001, ""), (2002, "w2 " * 50_000)]
    items = [(i, " ".join(pick.choices(words, k=pick.randrange(1, 12)))) for i in range(25)]
    items += [(50, None), (51, ""), (52, "unknown"), (53, "w1"), (53, "W2, w2"), (None, "w3 é")]
    assert compare(spark, docs, items)
    monkeypatch.setattr(ranked_search, "SHORT", 4)
    compare(spark, docs, items)
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", 20)
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 400)
    assert compare(spark, docs, items, k=3)


def test_search_of_empty_tables(spark):
    assert compare(spark, [], [(1, "a")]) == [] and compare(spark, [(1, "a")], []) == []
    assert compare(spark, [(1, None), (2, "")], [(1, "a")]) == []


def test_sparse_table_finds_the_first_largest_value():
    values = np.array([3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 9, 0])
    table = ranked_search.SparseTable(values)
    for i in range(len(values)):
        for j in range(i + 1, len(values) + 1):
            assert table.largest(i, j) == i + int(values[i:j].argmax())


def test_intervals_are_split_without_losing_documents(monkeypatch):
    pick = random.Random(13)
    for short in (0, 1, 7):
        monkeypatch.setattr(ranked_search, "SHORT", short)
        for _ in range(40):
            postings = sorted({(pick.randrange(5), pick.randrange(60)) for _ in range(120)})
            impact = np.array([pick.randrange(1, 6) for _ in postings])
            term, doc = (np.array(column) for column in zip(*postings))
            scores = np.bincount(doc, impact, 60).astype(int)
            expected = sorted(((-n, d) for d, n in enumerate(scores.tolist()) if n))[:4]
            assert ranked_search.Shard(doc, term, impact, 60).best(list(range(5)), 4) == [(-n, d) for n, d in expected]
