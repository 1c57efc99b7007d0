"""Packing of tokenised documents into training sequences of one length.

Documents are cut only where they exceed a sequence.  Best-fit decreasing takes
the pieces from the longest to the shortest and puts each into the open sequence
with the least room that still holds it.  Which pieces of one length go where
doesn't matter, so the packing is worked out on the number of pieces per length,
a table with at most one row per possible length: a segment tree over the
remaining capacities finds the tightest open sequences in logarithmic time, and
all pieces of a length that meet equal sequences are placed in one step.  The
pieces themselves never leave the executors; each is ranked among those of its
length and looks its place up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from surplus_spark.llm.text import id_and_text
from surplus_spark.session import new_work_dir

MEMO_WORDS = 1_000_000
# For workers that have other work to do.
SMALL_MEMO_WORDS = 250_000
SLICE_TEXTS = 2048
LINE_WORDS = 100
MARK = "\x01"
BUCKET_ROWS = 5_000
PIECES = "doc_id {id}, piece int, start long, length long, ids binary"


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers.

    A tokenizer that cuts at white space and drops it gives the ids of a text as
    those of its words one after the other, so each word is encoded once and then
    kept in a memo of bounded size.  Any other tokenizer gets whole texts.
    """

    def __init__(self, definition: str, memo_words: int = MEMO_WORDS) -> None:
        self.memo_words = memo_words
        self.tokenizer = Tokenizer.from_str(definition)
        sample = "Some words, 12 and more.\nA line's end"
        self.by_word = self._ids([sample])[0] == b"".join(self._ids(self._split(sample)))
        self.memo: dict[str, bytes] = {}

    @staticmethod
    def _split(text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of single words, encoded as long lines in which a mark stands between every two."""
        mark = self._ids([MARK])[0]
        if len(mark) != 4 or any(MARK in word for word in words):
            return self._ids(words)
        lines = [f" {MARK} ".join([*words[i:i + LINE_WORDS], ""]) for i in range(0, len(words), LINE_WORDS)]
        ids = b"".join(self._ids(lines))
        ends = np.flatnonzero(np.frombuffer(ids, "<u4") == int.from_bytes(mark, "little")) * 4
        return [ids[i:j] for i, j in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist())]

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of each text."""
        return self._encode_words(texts) if self.by_word else self._ids(texts.to_pylist())

    def _encode_words(self, texts: pa.StringArray) -> list[bytes]:
        """Arrow splits the texts and joins the ids again; only the different words of a slice are looked up."""
        if len(self.memo) > self.memo_words:
            self.memo.clear()
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [word for word in words if word not in self.memo]
        if new:
            self.memo.update(zip(new, self._word_ids(new)))
        ids = pa.array(map(self.memo.__getitem__, words), pa.large_binary()).take(coded.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[split.offsets.to_numpy()].tolist()
        joined = data.to_pybytes() if data else b""
        return [joined[i:j] for i, j in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def word_encoder(definition: str, memo_words: int) -> WordEncoder:
    """One encoder per Python worker, whose memo serves all of its tasks.

    Spark gives every core its task, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition, memo_words)


def cut_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
    keep_encoder: bool = True,
) -> DataFrame:
    """The documents' ids, each closed by ``end_id``, in pieces of at most ``capacity`` tokens.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids before the piece),
    ``length`` and ``ids`` (little-endian 32-bit numbers).  A null or empty text
    is one piece that holds ``end_id`` alone.  A Python worker keeps its encoder, with
    the words it knows, for its next task, unless ``keep_encoder`` is off: that costs
    time, but leaves the memory to whatever the worker does next.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    texts = id_and_text(docs, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition, MEMO_WORDS if keep_encoder else SMALL_MEMO_WORDS)
        end = np.uint32(end_id).tobytes()
        step = 4 * capacity
        # Slices bound what is in memory beside the batch itself.
        for batch in (b.slice(i, SLICE_TEXTS) for b in batches for i in range(0, b.num_rows, SLICE_TEXTS)):
            rows, pieces, starts, lengths, parts = [], [], [], [], []
            for row, ids in enumerate(encoder.encode(batch.column(1))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    parts.append(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])
        if not keep_encoder:
            del encoder
            word_encoder.cache_clear()
            pa.default_memory_pool().release_unused()

    return texts.mapInArrow(cut, PIECES.format(id=texts.schema["doc_id"].dataType.simpleString()))


class OpenBins:
    """Runs of equal open bins, and a segment tree that finds the tightest ones with enough room."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.size)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int, filled: bool) -> None:
        node = self.size + room
        self.tree[node] = filled
        while node > 1:
            node >>= 1
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if count and room:
            self.runs.setdefault(room, []).append((first, count))
            self._mark(room, True)

    def tightest(self, length: int) -> int | None:
        """The least room of an open bin that is at least ``length``."""
        node = self.size + length
        while not self.tree[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.tree[2 * node])
        return node - self.size

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        if not self.runs[room]:
            self._mark(room, False)
        return run


def plan_bins(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    One row per step: length, rank of the first piece placed, first bin, offset
    in the bin, and pieces per bin.  The steps of a length follow its ranks.
    """
    bins, opened, steps = OpenBins(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            if room is None:
                new = -(-left // (capacity // length))
                bins.add(capacity, opened, new)
                opened += new
                continue
            first, count = bins.take(room)
            each = room // length
            placed = min(left, count * each)
            filled, rest = divmod(placed, each)
            steps.append((length, rank, first, capacity - room, each))
            bins.add(room - each * length, first, filled)
            if rest:
                bins.add(room - rest * length, first + filled, 1)
            begun = filled + (rest > 0)
            bins.add(room, first + begun, count - begun)
            rank, left = rank + placed, left - placed
    return np.array(steps, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in as few sequences as best-fit decreasing finds.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.
    Each sequence is filled from offset 0 without gaps.  The pieces are written to
    the shared folder first, so that all passes see the same rows.
    """
    spark = pieces.sparkSession
    path = new_work_dir(spark, "pieces")
    pieces.write.parquet(path)
    stored = spark.read.parquet(path)
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    steps = plan_bins(counts, capacity)
    shift = np.int64(sum(counts.values()) + 1)
    keys = -steps[:, 0] * shift + steps[:, 1]

    buckets = -(-sum(counts.values()) // BUCKET_ROWS) or 1
    order = ["doc_id", "piece"]
    dealt = stored.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    ahead = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_bucket").count().select(
        "length", "_bucket", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*order)) - 1 + F.col("_before")

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        n, r = length.to_numpy(), rank.to_numpy()
        step = steps[np.searchsorted(keys, -n * shift + r, side="right") - 1]
        bin_, within = np.divmod(r - step[:, 1], step[:, 4])
        return pa.StructArray.from_arrays([pa.array(step[:, 2] + bin_), pa.array(step[:, 3] + within * n)], ["sequence_id", "offset"])

    ranked = dealt.join(starts, ["length", "_bucket"]).withColumn("_rank", rank)
    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
