"""Removal of passages that an earlier document already has, found with suffix automata.

A passage counts from ``least`` words.  Every run of so many words has an anchor, the
four words in it with the smallest hash, so documents that share the run share its
anchor; only text around anchors that two documents have is looked at.  Anchors that
first stood in one document make a shard of the reference, whose texts go into one
suffix automaton.  The documents of a shard stream through it by ascending id: the
longest run that ends at each word and occurs in an earlier document (its matching
statistic) shows what is repeated, and what is new joins the automaton.

All reference text together grows with the corpus, so automata aren't broadcast to all
tasks; each document's runs are sent to the shards that can match them instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from surplus_spark.llm.text import id_and_text

ANCHOR_WORDS = 4
# An anchor in more documents than this is a shard of its own, so that no shard gets all copies of a popular text.
POPULAR = 200
SLICE_ROWS = 1000
MEMO_WORDS = 300_000
RUNS = "shard bigint, doc_id {id}, row bigint, start int, end int, words binary"
SPANS = "doc_id {id}, row bigint, start int, end int"


class WordKeys(dict):
    """Hashes of words, each worked out once while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = key = xxh64_intdigest(word)
        return key


class Reference:
    """A suffix automaton over words that grows text by text."""

    def __init__(self) -> None:
        self.arcs: list[dict[bytes, int]] = [{}]
        self.fail, self.length = [-1], [0]

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            last = self._after(last, word)

    def _after(self, last: int, word: bytes) -> int:
        """The state of the longest run that ends with ``word`` after ``last``."""
        arcs, length = self.arcs, self.length
        known = arcs[last].get(word)
        if known is not None:
            return known if length[known] == length[last] + 1 else self._part(last, word, known)
        new = self._state({}, length[last] + 1, 0)
        at = last
        while at >= 0 and (known := arcs[at].get(word)) is None:
            arcs[at][word] = new
            at = self.fail[at]
        if at >= 0:
            self.fail[new] = known if length[known] == length[at] + 1 else self._part(at, word, known)
        return new

    def _state(self, arcs: dict[bytes, int], length: int, fail: int) -> int:
        self.arcs.append(arcs)
        self.length.append(length)
        self.fail.append(fail)
        return len(self.arcs) - 1

    def _part(self, at: int, word: bytes, whole: int) -> int:
        """Take the shorter runs out of ``whole``: those that also end where ``at`` goes on with ``word``."""
        part = self._state(dict(self.arcs[whole]), self.length[at] + 1, self.fail[whole])
        self.fail[whole] = part
        while at >= 0 and self.arcs[at].get(word) == whole:
            self.arcs[at][word] = part
            at = self.fail[at]
        return part

    def matched(self, words: list[bytes], least: int) -> list[tuple[int, int]]:
        """Spans of words whose runs of ``least`` words all occur in the automaton; spans may overlap."""
        arcs, fail, lengths = self.arcs, self.fail, self.length
        spans: list[tuple[int, int]] = []
        state = length = 0
        for end, word in enumerate(words, 1):
            while (following := arcs[state].get(word)) is None and state:
                state = fail[state]
                length = lengths[state]
            if following is None:
                length = 0
                continue
            state = following
            length += 1
            if length >= least:
                if spans and spans[-1][1] == end - 1:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((end - least, end))
        return spans


def unmatched(words: list[bytes], spans: list[tuple[int, int]], least: int) -> Iterator[list[bytes]]:
    """The parts of ``words`` that hold all runs of ``least`` words outside ``spans``."""
    start = 0
    for first, last in [*spans, (len(words) - least + 1, len(words))]:
        if first > start:
            yield words[start:first + least - 1]
        start = last - least + 1


def anchors(words: list[list[bytes]], least: int, keys: WordKeys) -> list[np.ndarray]:
    """For each text, the anchor of every run of ``least`` words."""
    found = []
    for text in words:
        if len(text) < least:
            found.append(np.zeros(0, np.int64))
            continue
        word = np.fromiter(map(keys.__getitem__, text), np.uint64, len(text))
        parts = len(word) - ANCHOR_WORDS + 1
        mixed = np.zeros(parts, np.uint64)
        for i in range(ANCHOR_WORDS):
            mixed = (mixed ^ word[i:i + parts]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        lowest, width = mixed.view(np.int64), 1
        while width < (wanted := least - ANCHOR_WORDS + 1):
            step = min(width, wanted - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        found.append(lowest)
    return found


def split_texts(column: pa.Array) -> list[list[bytes]]:
    return [text.encode("utf-8", "surrogatepass").split() for text in column.to_pylist()]


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, SLICE_ROWS) for batch in batches for i in range(0, batch.num_rows, SLICE_ROWS))


def _anchor_rows(texts: DataFrame, least: int, id_type: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = WordKeys()
        for batch in in_slices(batches):
            found = [np.unique(a) for a in anchors(split_texts(batch.column(1)), least, keys)]
            rows = np.repeat(np.arange(len(found)), [len(a) for a in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*found, np.zeros(0, np.int64)])), batch.column(0).take(pa.array(rows))], names=["anchor", "doc_id"])

    return texts.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(run, f"anchor bigint, doc_id {id_type}")


def _shared_runs(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document the runs whose anchors other documents have, for the shards of these anchors.

    Of equal runs in a slice only that of the smallest id is sent; the others repeat it, and go on as spans without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = WordKeys()
        for batch in in_slices(batches):
            ids, rows = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            shared = batch.column(3)
            texts = split_texts(batch.column(2))
            found: list[tuple] = []
            first: dict[tuple[int, bytes], object] = {}
            for i, (words, own) in enumerate(zip(texts, anchors(texts, least, keys))):
                if not len(own) or not shared[i].is_valid:
                    continue
                known, shard = (shared[i].values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(known)
                known, shard = known[order], shard[order]
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                has = known[at] == own
                to = shard[at]
                edges = np.flatnonzero(np.r_[True, (has[1:] != has[:-1]) | (to[1:] != to[:-1])])
                for start, end in zip(edges.tolist(), [*edges[1:].tolist(), len(own)]):
                    if has[start]:
                        run_ = (int(to[start]), b" ".join(words[start:end + least - 1]))
                        first[run_] = min(first.get(run_, ids[i]), ids[i])
                        found.append((i, start, end + least - 1, run_))
            sent = [ids[i] == first[run_] for i, _, _, run_ in found]
            taken = pa.array([i for i, *_ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] if s else rows[i] for (i, _, _, r), s in zip(found, sent)], pa.int64()), batch.column(0).take(taken),
                 batch.column(1).take(taken), pa.array([f[1] for f in found], pa.int32()), pa.array([f[2] for f in found], pa.int32()),
                 pa.array([r[1] if s else None for (*_, r), s in zip(found, sent)], pa.binary())],
                names=["shard", "doc_id", "row", "start", "end", "words"])

    return run


def _repeated(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans of runs that occur in documents with a smaller id, for runs ordered by shard and id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = doc = None
        reference, new = Reference(), []
        for batch in batches:
            found = []
            columns = (batch.column(c).to_pylist() for c in ("shard", "doc_id", "start", "end", "words"))
            for i, (of, own, start, end, text) in enumerate(zip(*columns)):
                if text is None:
                    found.append((i, start, end))
                    continue
                if of != shard:
                    shard, doc, reference, new = of, own, Reference(), []
                elif own != doc:
                    # A document isn't compared with itself, so it joins the reference when the next one comes.
                    for part in new:
                        reference.add(part)
                    doc, new = own, []
                words = text.split()
                spans = reference.matched(words, least)
                found += [(i, start + a, start + b) for a, b in spans]
                new += unmatched(words, spans, least)
            taken = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(taken), batch.column("row").take(taken), *[pa.array([f[k] for f in found], pa.int32()) for k in (1, 2)]],
                names=["doc_id", "row", "start", "end"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the words in its spans."""
    for batch in in_slices(batches):
        kept, sizes, removed = [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = text.encode("utf-8", "surrogatepass").split()
            sizes.append(len(words))
            if spans:
                gone = np.zeros(len(words), bool)
                for span in spans:
                    gone[span["start"]:span["end"]] = True
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"])


def repeated_spans(texts: DataFrame, least: int) -> DataFrame:
    """``doc_id``, ``row``, ``start`` and ``end`` of words that documents with a smaller id have; spans may overlap."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    anchor = _anchor_rows(texts, least, id_type)
    first, last = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    shared = anchor.groupBy("anchor").agg(first, last, F.count("*").alias("documents")).where("first < last")
    popular = F.when(F.col("documents") > POPULAR, F.col("anchor")).otherwise(F.lit(0))
    shards = shared.select("anchor", F.xxhash64("first", popular).alias("shard"))
    theirs = anchor.join(shards, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "shard")).alias("shared"))
    runs = texts.join(theirs, "doc_id", "left").select("doc_id", "row", "text", "shared").mapInArrow(_shared_runs(least), RUNS.format(id=id_type))
    ordered = runs.repartition("shard").sortWithinPartitions("shard", "doc_id")
    return ordered.mapInArrow(_repeated(least), SPANS.format(id=id_type))


def remove_substrings(docs: DataFrame, least: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the passages of ``least`` words or more that a document with a smaller id has.

    Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the
    remaining words joined by single spaces.  Words are split at ASCII white space and
    compared as they are.  Passages are judged on the texts given, not on what is
    left of them, and repetition within one document doesn't count.  Null texts have
    no words.  Rows with the same id count as one document, of which nothing is removed
    for the other's sake; rows without an id are neither cut nor compared with.
    """
    if least < ANCHOR_WORDS:
        raise ValueError(f"a passage needs at least {ANCHOR_WORDS} words")
    texts = id_and_text(docs, id_col, text_col).select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    spans = repeated_spans(texts, least).groupBy("doc_id").agg(F.collect_list(F.struct("row", "start", "end")).alias("spans"))
    own = F.filter("spans", lambda span: span["row"] == F.col("row"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    joined = texts.join(spans, "doc_id", "left").select("doc_id", "text", own.alias("spans"))
    return joined.mapInArrow(_cut, f"doc_id {id_type}, n_words bigint, n_removed bigint, text string")
