"""Alignment of two tokenizers over the same texts, scored by how often tokens meet.

Both tokenizers cut the bytes of a text.  Where their tokens end at the same byte,
a group of tokens on one side stands for a group on the other, and two tokens whose
bytes overlap are linked.  How often a pair of tokens is linked in the whole corpus
tells which link of a token is the usual one.

Every pair has a bitmap of the documents that link it, inverted like a posting list.
Further bitmaps, the planes, hold the binary digits of how often each document does.
Bitmaps are kept without their empty bytes and cover a block of documents: those of
a task's slices are OR-merged, and counting their bits gives the pair's documents
and links in the block, which Spark adds up.  The sums go back to the blocks, and
each bitmap hands the score of its pair to the documents in it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from surplus_spark.llm.byte_bpe import WHITE
from surplus_spark.llm.text import compressed, decompressed, id_and_text, slices
from surplus_spark.session import new_work_dir

SLICE_CHARS = 3_000_000
BLOCK_ENTRIES = 4_000_000
LINE_UNITS = 2_000
# A key of a bitmap byte holds the pair, the plane (5 bits) and the byte's place in the block (16 bits).
PLACE_BITS, PLANE_BITS = 16, 5
BLOCK_DOCS = 8 << PLACE_BITS
SPACE = "▁"

DOCUMENT = "doc_id: {id}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string"


class Bitmaps:
    """Compressed bitmaps of documents: the bytes that aren't zero, ordered by pair, plane and place."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values = keys, values

    @classmethod
    def merged(cls, keys: np.ndarray, values: np.ndarray) -> Bitmaps:
        """The OR of all bytes with the same key."""
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        return cls(keys[first], np.bitwise_or.reduceat(values, first) if len(first) else values)

    @classmethod
    def of_links(cls, pairs: np.ndarray, docs: np.ndarray) -> Bitmaps:
        """Bitmaps of links: ``pairs[i]`` is linked once more in document ``docs[i]``."""
        met = np.sort(pairs * BLOCK_DOCS + docs)
        first = np.flatnonzero(np.r_[True, met[1:] != met[:-1]][:len(met)])
        times, met = np.diff(np.r_[first, len(met)]), met[first]
        pair, doc = met // BLOCK_DOCS, met % BLOCK_DOCS
        keys, values = [], []
        for plane in range(int(times.max(initial=0)).bit_length()):
            has = (times >> plane & 1) > 0
            keys.append((pair[has] << PLANE_BITS | plane) << PLACE_BITS | doc[has] >> 3)
            values.append(np.uint8(1) << (doc[has] & 7).astype(np.uint8))
        return cls.merged(np.concatenate(keys), np.concatenate(values)) if keys else cls(met, met.astype(np.uint8))

    def by_pair(self) -> tuple[np.ndarray, np.ndarray]:
        """The different pairs, and the pair's number for every byte."""
        return np.unique(self.keys >> PLANE_BITS + PLACE_BITS, return_inverse=True)

    def links(self, number: np.ndarray, pairs: int) -> np.ndarray:
        """Links of each pair: the bits of plane p count 2 ** p."""
        plane = self.keys >> PLACE_BITS & (1 << PLANE_BITS) - 1
        total = np.zeros(pairs, np.int64)
        np.add.at(total, number, np.bitwise_count(self.values).astype(np.int64) << plane)
        return total

    def documents(self, number: np.ndarray, pairs: int) -> np.ndarray:
        """Documents of each pair: the bits of all its planes together."""
        apart = (number.astype(np.int64) << PLACE_BITS) | self.keys & (1 << PLACE_BITS) - 1
        every = Bitmaps.merged(apart, self.values)
        total = np.zeros(pairs, np.int64)
        np.add.at(total, every.keys >> PLACE_BITS, np.bitwise_count(every.values).astype(np.int64))
        return total

    def handed_out(self, scores: np.ndarray, docs: int) -> np.ndarray:
        """For each document, the sum of ``scores`` (one per byte, that of its pair) over its links."""
        total = np.zeros(docs + 8, np.int64)
        place = (self.keys & (1 << PLACE_BITS) - 1) << 3
        weighted = scores << (self.keys >> PLACE_BITS & (1 << PLANE_BITS) - 1)
        for bit in range(8):
            has = (self.values >> np.uint8(bit) & 1) > 0
            np.add.at(total, place[has] + bit, weighted[has])
        return total[:docs]


def byte_length(piece: str) -> int:
    return 1 if re.fullmatch("<0x[0-9A-F]{2}>", piece) else len(piece.replace(SPACE, " ").encode())


class Aligner:
    """Tokens of both vocabularies and their links, for many texts at once.

    Neither tokenizer joins a word to white space after it, so each different word,
    with the white space before it, is worked out once per slice.  Texts with white
    space that a vocabulary does join to a word, a carriage return say, go whole.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        self.size_b = len(self.b)
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.length_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.length_a[number] = len(token)
        pieces = [self.b.id_to_piece(i) for i in range(self.size_b)]
        self.length_b = np.array([byte_length(p) for p in pieces], np.int64)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        joined = {found[1] for p in pieces for found in re.findall(f"[^{WHITE}{SPACE}][{WHITE}{SPACE}]", p)}
        self.joins = re.compile(f"[{re.escape(''.join(joined)).replace(SPACE, ' ')}]") if joined else None
        self.units = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
        self.start_b = self.b.encode("x")
        marks = ((self.length_a, ",", "|"), (self.length_b, ",", ";"))
        self.names = pa.array([f"{i}{mark}".encode() for lengths, *both in marks for i in range(len(lengths)) for mark in both], pa.large_binary())

    def split(self, text: str) -> list[str]:
        """The units of a text after a space, which both tokenizers see before it; none for an empty text."""
        if not text:
            return []
        return [f" {text}"] if self.joins and self.joins.search(text) else self.units.findall(f" {text}")

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers for all units on end, and whether each unit comes out as it went in.

        Units run on in one line, except those that end in white space or can't be read back.
        """
        alone = [u[-1] in " \t\n\r\x0b\x0c" or u[-1].isspace() or SPACE in u for u in units]
        lines, start = [], 0
        for i, single in enumerate(alone):
            if single or i - start >= LINE_UNITS:
                lines += [units[start:i]] * (i > start) + [units[i:i + 1]] * single
                start = i + single
        lines += [units[start:]] * (start < len(units))
        texts = ["".join(line) for line in lines]
        ids_a = [np.array(e.ids, np.int64) for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        ids_b = [np.array(ids[len(self.start_b):], np.int64) for ids in self.b.encode([f"x{t}" for t in texts], num_threads=1)]
        good = []
        for k, (line, text) in enumerate(zip(lines, texts)):
            same = b"".join(map(self.bytes_b.__getitem__, ids_b[k].tolist())) == text.encode("utf-8", "surrogatepass")
            good += [same] * len(line)
            if not same:
                if len(line) > 1:
                    raise ValueError("the piece vocabulary changes texts in a way that words don't show")
                ids_a[k] = ids_b[k] = np.zeros(0, np.int64)
        return np.concatenate(ids_a), np.concatenate(ids_b), np.array(good)

    def align(self, texts: list[str]) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray]:
        """Per text the numbers of A tokens, B tokens, groups and links, and the groups' checksum; then all links' pairs and texts."""
        split = [self.split(text) for text in texts]
        places: dict[str, int] = dict.fromkeys(chain.from_iterable(split), 0)
        places.update(zip(places, range(len(places))))
        if not places:
            return [np.zeros(len(texts), np.int64)] * 4, [""] * len(texts), *[np.zeros(0, np.int64)] * 2
        units = list(places)
        a, b, good = self.encode(units)
        sizes = np.where(good, np.fromiter((len(u.encode("utf-8", "surrogatepass")) for u in units), np.int64, len(units)), 0)
        ends, ends_a, ends_b = np.cumsum(sizes), np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        cuts = np.union1d(ends_a, ends_b)
        pairs = a[np.searchsorted(ends_a, cuts)] * self.size_b + b[np.searchsorted(ends_b, cuts)]
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        until = [np.searchsorted(found, ends, "right") for found in (ends_a, ends_b, both, cuts)]
        counts = [np.diff(u, prepend=0) for u in until]
        names = self._group_names(a, b, ends_a, ends_b, both, until)

        codes = [np.fromiter(map(places.__getitem__, found), np.int64, len(found)) for found in split]
        whole = np.array([bool(good[c].all()) for c in codes])
        codes = [c if keep else c[:0] for c, keep in zip(codes, whole)]
        sums = [np.array([int(n[c].sum()) for c in codes]) for n in counts]
        digests = [sha256(b"".join(map(names.__getitem__, c.tolist()))[:-1]).hexdigest() if len(c) else "" for c in codes]
        every = np.concatenate(codes)
        times = counts[3][every]
        at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - (until[3] - counts[3])[every], times)
        return sums, digests, pairs[at], np.repeat(np.arange(len(texts)), sums[3])

    def _group_names(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, both: np.ndarray,
                     until: list[np.ndarray]) -> list[bytes]:
        """Each unit's groups as ``a1,a2|b1;``: every id is followed by its mark, A before B in a group."""
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + np.isin(ends_a, both, assume_unique=True)
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = (
            2 * (len(self.length_a) + b) + np.isin(ends_b, both, assume_unique=True))
        _, offsets, data = self.names.take(pa.array(order)).buffers()
        text = data.to_pybytes() if data else b""
        cut = np.frombuffer(offsets, np.int64)[np.r_[0, until[0] + until[1]]].tolist()
        return [text[i:j] for i, j in zip(cut, cut[1:])]


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One per Python worker; Spark gives every core its task, so the tokenizers start no threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(definition, model)


def _blocks(definition: str, model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of one block each: its documents, and its bitmaps with the links and documents of every pair."""
    def packed(held: list[tuple], bitmaps: Bitmaps, number: int) -> pa.RecordBatch:
        pairs, own = bitmaps.by_pair()
        docs = pa.StructArray.from_arrays(
            [pa.concat_arrays([h[0] for h in held]), *[pa.array(np.concatenate([h[1][i] for h in held])) for i in range(4)],
             pa.array(chain.from_iterable(h[2] for h in held), pa.string())],
            names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        found = pa.StructArray.from_arrays(
            [pa.array(pairs), pa.array(bitmaps.links(own, len(pairs))), pa.array(bitmaps.documents(own, len(pairs)))],
            names=["pair", "links", "documents"])
        # Pairs are known by their number in the block from here on.
        low = (bitmaps.keys & (1 << PLANE_BITS + PLACE_BITS) - 1).astype("<u4")
        parts = (np.bincount(own, minlength=len(pairs)).astype("<u4"), low, bitmaps.values)
        block = (TaskContext.get().partitionId() << 32) + number
        as_list = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (docs, found)]
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), *as_list, *[pa.array([compressed(p)], pa.binary()) for p in parts]],
            names=["block", "docs", "pairs", "sizes", "places", "bytes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(definition, model)
        held, bitmaps, number, docs = [], Bitmaps(np.zeros(0, np.int64), np.zeros(0, np.uint8)), 0, 0
        for part in slices(batches, SLICE_CHARS):
            if held and (len(bitmaps.keys) > BLOCK_ENTRIES or docs + part.num_rows > BLOCK_DOCS):
                yield packed(held, bitmaps, number)
                held, bitmaps, number, docs = [], Bitmaps(bitmaps.keys[:0], bitmaps.values[:0]), number + 1, 0
            sums, digests, pairs, at = tool.align(part.column(1).to_pylist())
            new = Bitmaps.of_links(pairs, at + docs)
            bitmaps = Bitmaps.merged(np.r_[bitmaps.keys, new.keys], np.r_[bitmaps.values, new.values])
            held.append((part.column(0), sums, digests))
            docs += part.num_rows
        if held:
            yield packed(held, bitmaps, number)

    return run


def unpacked(sizes: bytes, places: bytes, values: bytes) -> tuple[Bitmaps, np.ndarray]:
    """A block's bitmaps with keys that lack the pair, and the pair's number in the block for every byte."""
    counts = decompressed(sizes, "<u4")
    return Bitmaps(decompressed(places, "<u4").astype(np.int64), decompressed(values, np.uint8)), np.repeat(np.arange(len(counts)), counts)


def inverted(docs: DataFrame, bytes_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All blocks of documents with their bitmaps, written once to the shared folder."""
    with open(bytes_path, encoding="utf-8") as file:
        definition = file.read()
    with open(pieces_path, "rb") as file:
        model = file.read()
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    path = new_work_dir(docs.sparkSession, "token-links")
    schema = (f"block bigint, docs array<struct<{DOCUMENT.format(id=kind)}>>, "
              "pairs array<struct<pair: bigint, links: bigint, documents: bigint>>, sizes binary, places binary, bytes binary")
    texts.mapInArrow(_blocks(definition, model), schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair`` (A id times the size of B, plus B id) with its ``links`` and ``documents`` in the corpus."""
    found = blocks.select(F.explode("pairs").alias("p")).select("p.*")
    return found.groupBy("pair").agg(F.sum("links").alias("links"), F.sum("documents").alias("documents"))


def align_documents(docs: DataFrame, bytes_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a piece vocabulary (B) meet in each document.

    Both see a space before the text.  Per row of ``docs``: ``doc_id``, ``n_a`` and
    ``n_b`` tokens, ``n_groups`` that end at the same byte, ``n_links`` of tokens that
    overlap, ``n_best`` links whose pair is the most frequent of its B token (ties
    included), ``count_sum`` of the corpus-wide counts of all links, and the checksum
    ``groups_sha256`` of the groups.  A text that is null or empty, or that B changes,
    has no tokens: zeros and an empty checksum.  Rows with the same id stay apart.
    """
    blocks = inverted(docs, bytes_path, pieces_path, id_col, text_col)
    size_b = len(SentencePieceProcessor(model_file=pieces_path))
    by_b = Window.partitionBy(F.col("pair") % size_b)
    counted = pair_counts(blocks).withColumn("best", F.col("links") == F.max("links").over(by_b))
    asked = blocks.select(F.col("block").alias("asks"), F.posexplode("pairs").alias("number", "p")).select("asks", "number", "p.pair")
    answers = asked.join(counted.select("pair", "links", "best"), "pair").select("asks", "number", "links", "best")

    def score(block: pa.Table, scores: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(pa.chunked_array([block.column("docs").combine_chunks().flatten()]))
        order = np.argsort(scores.column("number").to_numpy())
        bitmaps, number = unpacked(*(block.column(c)[0].as_py() for c in ("sizes", "places", "bytes")))
        sums = []
        for column in ("best", "links"):
            found = np.asarray(scores.column(column).to_numpy())[order].astype(np.int64)
            sums.append(bitmaps.handed_out(found[number] if len(number) else number, rows.num_rows))
        for name, values in zip(("n_best", "count_sum"), sums):
            rows = rows.append_column(name, pa.array(values))
        return rows

    id_type = blocks.schema["docs"].dataType.elementType["doc_id"].dataType.simpleString()
    schema = f"{DOCUMENT.format(id=id_type)}, n_best: bigint, count_sum: bigint".replace(":", "")
    bitmaps = blocks.select("block", "docs", "sizes", "places", "bytes").groupBy("block")
    return bitmaps.cogroup(answers.groupBy("asks")).applyInArrow(score, schema)
