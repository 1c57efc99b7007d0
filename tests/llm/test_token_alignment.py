"""Alignment of two tokenizers against a plain comparison of byte ranges."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from surplus_spark.llm import text, token_alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Invented texts: nulls, blanks, white space of all kinds, carriage returns, marks that the pieces change, and repeats.
TEXTS = [None, "", " ", "a", "The theme of these theses.", "The theme of these theses.", "a  b\n\n  c \t d ", "x;\r\ny }\r\n  z", "it's▁here", "<s> é 漢字 🙂 <0x0A>",
         "x" * 5000, "end\n", "\n  start", "word " * 3000, "<|endoftext|> \x00 \x1c a　b  c"]


def ranges(lengths):
    ends = [sum(lengths[:i + 1]) for i in range(len(lengths))]
    return [(end - n, end) for n, end in zip(lengths, ends)]


def plain(texts):
    """Tokens, groups and links of each text, comparing neighbouring byte ranges one by one."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    tokens, found = a.get_vocab(), []
    size = {number: len(token) for token, number in tokens.items()}
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        read = b"".join(bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b)
        if not text or read != (" " + text).encode():
            found.append(([], [], [], []))
            continue
        lengths = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
        at_a, at_b = ranges([size[i] for i in ids_a]), ranges(lengths)
        links, groups, i, j, own = [], [], 0, 0, ([ids_a[0]], [ids_b[0]])
        while True:
            links.append((ids_a[i], ids_b[j]))
            end_a, end_b = at_a[i][1], at_b[j][1]
            if end_a == end_b:
                groups.append(own)
                if i + 1 == len(ids_a):
                    break
                own = ([], [])
            if end_a <= end_b:
                i += 1
                own[0].append(ids_a[i])
            if end_b <= end_a:
                j += 1
                own[1].append(ids_b[j])
        found.append((ids_a, ids_b, groups, links))
    return found


def expected(texts):
    found = plain(texts)
    count = Counter(link for *_, links in found for link in links)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(most.get(b, 0), n)
    for a, b, groups, links in found:
        names = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (len(a), len(b), len(groups), len(links), sha256(names.encode()).hexdigest() if links else "",
               sum(count[k] == most[k[1]] for k in links), sum(map(count.__getitem__, links)))


def aligned(spark, texts, partitions=3):
    rows = [(i, t, "n", "l") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, block string, links string").repartition(partitions)
    return [tuple(r)[1:] for r in token_alignment.align_documents(table, *PATHS).orderBy("doc_id").collect()]


def test_alignment_equals_plain_comparison(spark):
    pick = random.Random(4)
    made = ["".join(pick.choice("the in.'É1 \n\t▁;\r"[:pick.choice((9, 12, 16))]) for _ in range(pick.randrange(120))) for _ in range(300)]
    assert aligned(spark, TEXTS + made) == list(expected(TEXTS + made))


def test_alignment_over_many_slices_and_blocks(monkeypatch):
    """Bitmaps of slices are merged, and a bit on either side of a byte's edge survives."""
    tool = token_alignment.aligner(open(PATHS[0], encoding="utf-8").read(), open(PATHS[1], "rb").read())
    texts = [t or "" for t in TEXTS] * 3
    _, _, pairs, docs = tool.align(texts)
    whole = token_alignment.Bitmaps.of_links(pairs, docs)
    for cut in (7, 8, 20):
        parts = [token_alignment.Bitmaps.of_links(pairs[side], docs[side]) for side in (docs < cut, docs >= cut)]
        keys, values = (sum((getattr(p, name).tolist() for p in parts), []) for name in ("keys", "values"))
        merged = token_alignment.Bitmaps.merged(*map(np.array, (keys, values)))
        assert (merged.keys == whole.keys).all() and (merged.values == whole.values).all()
    found, number = whole.by_pair()
    times, different = Counter(pairs.tolist()), {(p, d) for p, d in zip(pairs.tolist(), docs.tolist())}
    assert dict(zip(found.tolist(), whole.links(number, len(found)).tolist())) == times
    assert dict(zip(found.tolist(), whole.documents(number, len(found)).tolist())) == Counter(p for p, _ in different)


def test_alignment_of_odd_tables(spark):
    assert aligned(spark, []) == []
    assert aligned(spark, [None, "", None]) == [(0, 0, 0, 0, "", 0, 0)] * 3
    twice = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b"), (1, "c")], "doc_id long, text string")
    assert sorted(r.n_links for r in token_alignment.align_documents(twice, *PATHS).collect()) == [1, 2, 2, 2]


@pytest.mark.parametrize("block", [1, 50])
def test_small_slices_give_the_same_result(spark, monkeypatch, block):
    cut = text.slices(iter([pa.record_batch([[1, 2, 3, 4], ["a" * 60, "b", "c", "d" * 70]], names=["doc_id", "text"])]), block)
    assert [b.num_rows for b in cut] == ([1, 1, 1, 1] if block == 1 else [1, 2, 1])
