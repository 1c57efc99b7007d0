"""Removal of repeated passages against a plain comparison of all windows."""

import random
import re

from surplus_spark.llm import substring_dedup


def plain(rows, least):
    """Every row's words that lie in no window which a document with a smaller id has."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - least + 1):
            if i is not None:
                window = tuple(words[k:k + least])
                first[window] = min(first.get(window, i), i)
    for i, words in split:
        gone = {k + j for k in range(len(words) - least + 1) for j in range(least) if i is not None and first[tuple(words[k:k + least])] < i}
        yield i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


def compare(spark, rows, least=13):
    table = spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id long, text string, shared string, row long").repartition(3)
    found = [tuple(r) for r in substring_dedup.remove_substrings(table, least).collect()]
    assert sorted(found, key=repr) == sorted(plain(rows, least), key=repr)
    return found


def made_up(pick, documents):
    """Documents of random words, with copies, copies with changed words, and passages that several have."""
    words = [f"w{i}" for i in range(60)]
    passages = [pick.choices(words, k=n) for n in (12, 13, 14, 30, 80)]
    texts = []
    for _ in range(documents):
        text = pick.choices(words, k=pick.randrange(80))
        if texts and pick.random() < 0.4:
            text = list(pick.choice(texts))
            for _ in range(pick.randrange(3)):
                if text:
                    text[pick.randrange(len(text))] = pick.choice(words)
        for _ in range(pick.randrange(3)):
            at = pick.randrange(len(text) + 1)
            text[at:at] = pick.choice(passages)
        texts.append(text)
    return [" ".join(t) for t in texts]


def test_repeated_passages_go(spark, monkeypatch):
    pick = random.Random(21)
    rows = list(enumerate(made_up(pick, 250)))
    pick.shuffle(rows)
    long = " ".join(pick.choices("abcdefgh", k=20_000))
    rows += [(None, rows[0][1]), (None, rows[0][1]), (900, rows[1][1]), (900, rows[1][1]), (900, rows[2][1]), (901, None), (902, ""), (903, " \n"),
             (904, long), (905, long + " end"), (906, "é\x1c漢 " * 20), (907, "x\té\x1c漢\x0b" * 20), (908, "again " * 300), (909, "again " * 13)]
    assert sum(r[2] for r in compare(spark, rows)) > 1000
    monkeypatch.setattr(substring_dedup, "POPULAR", 3)
    monkeypatch.setattr(substring_dedup, "SLICE_ROWS", 10)
    compare(spark, rows)


def test_other_lengths_and_empty_tables(spark):
    rows = list(enumerate(made_up(random.Random(22), 60)))
    compare(spark, rows, 4)
    compare(spark, rows, 30)
    assert compare(spark, []) == []


def test_automaton_matches_every_run():
    pick = random.Random(23)
    for _ in range(200):
        texts = [[b"%d" % pick.randrange(3) for _ in range(pick.randrange(25))] for _ in range(4)]
        reference = substring_dedup.Reference()
        for text in texts[1:]:
            reference.add(text)
        known = {tuple(t[i:i + 3]) for t in texts[1:] for i in range(len(t) - 2)}
        expected = {i + j for i in range(len(texts[0]) - 2) if tuple(texts[0][i:i + 3]) in known for j in range(3)}
        assert {i for a, b in reference.matched(texts[0], 3) for i in range(a, b)} == expected
