"""Byte-level BPE: texts to token ids and back, by a table of ranks.

A split pattern cuts a text into pieces; in each piece the pair of neighbouring
tokens with the lowest rank is merged, the leftmost on ties, until no pair has a
rank.  A segment tree over the byte positions holds the rank of the pair that
starts at each position, so its root is always the next merge, and a merge
updates three leaves.  Short pieces of one length class are merged side by side
in NumPy arrays, one tree per row; long ones go through a tree of their own.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surplus_spark.llm.text import id_and_text

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A run without white space and the space before it, or white space as the pattern takes it.  No piece of
# the pattern crosses such a run's ends, so the ids of a run don't depend on the text around it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUN = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
NONE = np.int32(2**31 - 1)
# Up to this many bytes, a rank and a position share 32 bits.
LONG_PIECE = 64
MEMO_RUNS = 1_200_000
SLICE_TEXTS = 256
# Ids of runs met before, by rank table: a Python worker keeps them from task to task.
MEMOS: dict[int, dict[str, bytes]] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class ByteBpe:
    """Encoder and decoder for one rank table; every single byte must have a rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.base = max(ranks.values()) + 2
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        if self.base > 1 << 24:
            raise ValueError("ranks must be below 2 ** 24")
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a * self.base + b] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        self.whole = {token: np.array([rank], "<i4").tobytes() for token, rank in ranks.items()}
        self.digest = zlib.crc32(repr((sorted(ranks.items()))).encode())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers.  Slices and a bounded memo keep memory in check."""
        return [ids for i in range(0, len(texts), SLICE_TEXTS) for ids in self._encode_slice(texts[i:i + SLICE_TEXTS])]

    def _encode_slice(self, texts: list[str]) -> list[bytes]:
        memo = MEMOS.setdefault(self.digest, {})
        runs = [RUN.findall(text) for text in texts]
        new = set().union(*runs).difference(memo)
        if len(memo) + len(new) > MEMO_RUNS:
            memo.clear()
            new = set().union(*runs)
        split = regex.compile(PATTERN).findall
        pieces = {run: [run] if run.removeprefix(" ").isalpha() else split(run) for run in new}
        merged = self.merge_pieces(list(set().union(*pieces.values())))
        memo.update((run, b"".join(map(merged.__getitem__, found))) for run, found in pieces.items())
        return [b"".join(map(memo.__getitem__, found)) for found in runs]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def merge_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids as little-endian 32-bit numbers for each piece."""
        out, by_size = {}, defaultdict(list)
        for piece in pieces:
            data = piece.encode("utf-8")
            if data in self.whole:
                out[piece] = self.whole[data]
            elif len(data) > LONG_PIECE:
                out[piece] = self._merge_long(data)
            else:
                by_size[(len(data) - 1).bit_length()].append((piece, data))
        for bits, group in by_size.items():
            out.update(zip((piece for piece, _ in group), self._merge_rows([data for _, data in group], bits)))
        return out

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a.astype(np.int64) * self.base + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NONE)

    def _merge_rows(self, rows: list[bytes], bits: int) -> list[bytes]:
        """All rows of at most ``2 ** bits`` bytes at once; slot ``size`` of a row stands for no neighbour."""
        size, n = 1 << bits, len(rows)
        lengths = np.fromiter(map(len, rows), np.int64, n)
        data = np.frombuffer(b"".join(row.ljust(size + 1, b"\0") for row in rows), np.uint8).reshape(n, size + 1)
        nobody = np.int32(self.base - 1)
        token = np.where(np.arange(size + 1) < lengths[:, None], self.bytes[data], nobody)
        after = np.tile(np.minimum(np.arange(1, size + 2, dtype=np.int32), size), (n, 1))
        after[np.arange(n), lengths - 1] = size
        before = np.tile(np.r_[size, np.arange(size)].astype(np.int32), (n, 1))
        place = np.arange(size, dtype=np.int32)
        tree = np.full((n, 2 * size), NONE)
        ranks = self._rank(token[:, :-1], token[:, 1:])
        tree[:, size:] = np.where(ranks < NONE, ranks << bits | place, NONE)
        for level in reversed(range(bits)):
            half = 1 << level
            tree[:, half:2 * half] = np.minimum(tree[:, 2 * half:4 * half:2], tree[:, 2 * half + 1:4 * half:2])
        # Flat views: a row's links start at ``base``, its tree at ``root``.
        tokens, afters, befores, trees = token.ravel(), after.ravel(), before.ravel(), tree.ravel()
        row = np.flatnonzero(tree[:, 1] < NONE)
        base, root = row * (size + 1), row * (2 * size)
        best = trees[root + 1]
        while len(base):
            at, rank = best & (size - 1), best >> bits
            here = base + at
            gone, left = afters[here], befores[here]
            right = afters[base + gone]
            tokens[here], tokens[base + gone] = rank, nobody
            afters[here], befores[base + right] = right, at
            leaves = root + size
            trees[leaves + gone] = NONE
            found = self._rank(np.concatenate([rank, tokens[base + left]]), np.concatenate([tokens[base + right], rank]))
            own, previous = found[:len(base)], found[len(base):]
            trees[leaves + at] = np.where(own < NONE, own << bits | at, NONE)
            first = left == size
            left = np.where(first, at, left)
            previous = np.where(first, own, previous)
            trees[leaves + left] = np.where(previous < NONE, previous << bits | left, NONE)
            for node in (at, gone, left):
                node += size
            for _ in range(bits):
                for node in (gone, left, at):
                    node >>= 1
                    child = root + 2 * node
                    trees[root + node] = np.minimum(trees[child], trees[child + 1])
            best = trees[root + 1]
            open_ = best < NONE
            base, root, best = base[open_], root[open_], best[open_]
        live = token != nobody
        ids, ends = token[live].astype("<i4"), np.cumsum(live.sum(axis=1)) * 4
        buffer = ids.tobytes()
        return [buffer[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())]

    def _merge_long(self, data: bytes) -> bytes:
        """One piece of any length, in time that grows as its length times the tree's height."""
        n = len(data)
        size = 1 << (n - 1).bit_length()
        token = [*self.bytes[np.frombuffer(data, np.uint8)].tolist(), None]
        after, before = [*range(1, n + 1), n], [n, *range(n)]
        none = (int(NONE), 0)
        ranks = self._rank(np.array(token[:-2]), np.array(token[1:-1])).tolist()
        tree = [none] * size + [(r, i) if r < NONE else none for i, r in enumerate(ranks)]
        tree += [none] * (2 * size - len(tree))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        pairs = dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist())) if n > 4096 else None

        def put(i: int) -> None:
            a, b = token[i], token[after[i]]
            rank = None
            if a is not None and b is not None:
                key = a * self.base + b
                if pairs is not None:
                    rank = pairs.get(key)
                else:
                    k = int(np.searchsorted(self.pair_keys, key))
                    rank = int(self.pair_ranks[k]) if k < len(self.pair_keys) and self.pair_keys[k] == key else None
            node = size + i
            tree[node] = none if rank is None else (rank, i)
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] is not none and tree[1] != none:
            rank, i = tree[1]
            gone = after[i]
            token[i], token[gone] = rank, None
            after[i] = after[gone]
            before[after[i]] = i
            put(gone)
            put(i)
            if before[i] != n:
                put(before[i])
        return np.array([t for t in token if t is not None], "<i4").tobytes()


def encode(text: Column, bpe: ByteBpe) -> Column:
    """Token ids of a text as an array of integers; null texts count as empty."""
    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        encoded = bpe.encode(texts.to_pylist())
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(encoded), "<i4"))

    # Else every column that is worked out from the ids encodes the text again.
    return run.asNondeterministic()(F.coalesce(text, F.lit("")))


def by_list(ids: pa.Array, function: Callable[[list[int]], bytes | str]) -> list[bytes | str | None]:
    """``function`` of each list of ids; null for a null list."""
    return [None if found.values is None else function(found.values.to_numpy().tolist()) for found in ids]


def decode(ids: Column, bpe: ByteBpe) -> Column:
    """The bytes that token ids stand for; a null array gives null."""
    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        return pa.array(by_list(lists, bpe.decode), pa.binary())

    return run(ids)


def digest_of(ids: list[int]) -> str:
    return sha256(" ".join(map(str, ids)).encode()).hexdigest()


def ids_sha256(ids: Column) -> Column:
    """SHA-256 of the ids in decimal, joined by spaces: the same for the same ids in any tool."""
    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        return pa.array(by_list(lists, digest_of), pa.string())

    return run(ids)


def token_digests(text: Column, bpe: ByteBpe) -> Column:
    """A struct for each text: ``n_tokens``, ``ids_sha256`` as :func:`ids_sha256` gives it, and ``decoded_sha256``,
    the checksum of the bytes decoded from the ids.  Ids never leave the worker."""
    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def run(texts: pa.Array) -> pa.Array:
        found = []
        for i in range(0, len(texts), SLICE_TEXTS):
            for data in bpe.encode(texts.slice(i, SLICE_TEXTS).to_pylist()):
                ids = np.frombuffer(data, "<i4").tolist()
                found.append((len(ids), digest_of(ids), sha256(bpe.decode(ids)).hexdigest()))
        counts, own, decoded = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(own, pa.string()), pa.array(decoded, pa.string())],
                                          names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return run.asNondeterministic()(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every row."""
    return id_and_text(docs, id_col, text_col).select("doc_id", encode(F.col("text"), bpe).alias("ids"))
