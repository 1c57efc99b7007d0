"""Near-duplicate documents by SimHash: groups linked through a few differing bits.

Fingerprints come from word shingles.  Different fingerprints that share enough
blocks of bits meet in one bucket, and a bucket is compared bit-sliced: its
fingerprints are stored as 64 bit planes, one bit per fingerprint, so a single
machine word holds one bit of 64 fingerprints.  A shifted copy of the planes
lines every fingerprint up with the one ``d`` places further on, carry-save
counters add up the differing bits of all pairs at once, and the counting stops
as soon as every pair has exceeded the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from surplus_spark.llm import bits
from surplus_spark.llm.components import connected_components
from surplus_spark.llm.text import free_name

HASH_SEED = 42
CHUNK = 1 << 16
BATCH_ROWS = 1 << 18
CELL_ROWS = 8192


def fingerprint_text(text: str, shingle: int) -> int:
    """64-bit fingerprint: a bit is 1 if it is set in over half of the shingles' XXH64, repeats included.

    ``bytes`` methods fold only A-Z and split at ASCII white space only.  A text
    of fewer words than a shingle is one shingle; a text without words gives 0.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    last = ends[min(shingle, len(found)) - 1:]
    first = np.r_[0, ends[:len(last) - 1] + 1]
    ones = np.zeros(bits.BITS, np.int64)
    for at in range(0, len(last), CHUNK):
        hashes = [xxh64_intdigest(joined[i:j], HASH_SEED)
                  for i, j in zip(first[at:at + CHUNK].tolist(), last[at:at + CHUNK].tolist())]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])


def shingle_fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of a text column as a long; null texts count as empty."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts], dtype="int64")

    return run(F.coalesce(text, F.lit("")))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 planes of packed bits; bit i of plane b is bit b of value i."""
    by_bit = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return _packed(by_bit)


def _packed(flags: np.ndarray) -> np.ndarray:
    n = flags.shape[-1]
    padded = np.zeros((*flags.shape[:-1], -(-n // 64) * 64), dtype=np.uint8)
    padded[..., :n] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _shifted(planes: np.ndarray, d: int) -> np.ndarray:
    """The planes moved ``d`` places towards the front, filled up with zeros."""
    skip, rest = divmod(d, 64)
    out = np.zeros_like(planes)
    width = planes.shape[-1] - skip
    if width > 0:
        out[..., :width] = planes[..., skip:] >> np.uint64(rest)
        if rest and width > 1:
            out[..., :width - 1] |= planes[..., skip + 1:] << np.uint64(64 - rest)
    return out


def near_at(planes: np.ndarray, d: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Packed flags of the ``wanted`` positions whose value is within ``radius`` bits of that ``d`` further on."""
    digits = [np.zeros_like(wanted) for _ in range(radius.bit_length() + 1)]
    over = ~wanted
    for first in range(0, bits.BITS, 8):
        own = planes[first:first + 8]
        differ = own ^ _shifted(own, d)
        for a, b in zip(differ[::2], differ[1::2]):
            half = digits[0] ^ a
            carry = (digits[0] & a) | (half & b)
            digits[0] = half ^ b
            for k in range(1, len(digits)):
                digits[k], carry = digits[k] ^ carry, digits[k] & carry
            over |= carry
        if (exceeds := over | _above(digits, radius)).min() == np.uint64(0xFFFFFFFFFFFFFFFF):
            return np.zeros_like(wanted)
    return ~exceeds


def _above(digits: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the binary numbers in ``digits`` (lowest first) exceed ``radius``."""
    above, equal = np.zeros_like(digits[0]), ~np.zeros_like(digits[0])
    for k in reversed(range(len(digits))):
        if radius >> k & 1:
            equal &= digits[k]
        else:
            above |= equal & digits[k]
            equal &= ~digits[k]
    return above


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; a label is the first position of its group."""
    while True:
        x, y = labels[a], labels[b]
        if (open_ := x != y).sum() == 0:
            return
        np.minimum.at(labels, np.maximum(x, y)[open_], np.minimum(x, y)[open_])
        while (labels != (up := labels[labels])).any():
            labels[:] = up


def linked_positions(keys: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by key: the first position that each is linked to within its key.

    Rows of one key are compared at growing distances.  Keys whose rows are all
    linked already, or that have no rows so far apart, leave the comparison.
    """
    labels = np.arange(len(keys))
    at, d = labels.copy(), 1
    while len(at) > 1:
        k, planes = keys[at], bit_planes(values[at])
        until = d * 2
        while d < until:
            same = np.zeros(len(at), dtype=np.uint8)
            same[:-d or None] = k[:-d] == k[d:] if d < len(at) else 0
            if not same.any():
                return labels
            near = near_at(planes, d, _packed(same), radius)
            hits = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little")) if near.any() else near[:0]
            if len(hits):
                _join(labels, at[hits], at[hits.astype(np.int64) + d])
            d += 1
        start = np.r_[True, k[1:] != k[:-1]]
        group = np.cumsum(start) - 1
        size = np.bincount(group)
        own = labels[at]
        apart = np.bincount(group, weights=own != own[start][group]) > 0
        at = at[((size > d) & apart)[group]]
    return labels


def _links(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(part: pd.DataFrame) -> pd.DataFrame:
            node = part["node"].to_numpy()
            first = linked_positions(part["bucket"].to_numpy(), part["fingerprint"].to_numpy(), radius)
            joined = node != node[first]
            return pd.DataFrame({"a": node[joined], "b": node[first][joined]})

        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BATCH_ROWS:
                rows = pd.concat(held, ignore_index=True)
                done = int((rows["bucket"] != rows["bucket"].iloc[-1]).to_numpy().nonzero()[0].max(initial=-1)) + 1
                yield linked(rows[:done])
                held = [rows[done:]]
        if held:
            yield linked(pd.concat(held, ignore_index=True))

    return run


def near_links(nodes: DataFrame, radius: int = 4, blocks: int | None = None, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node``s whose ``fingerprint``s are within ``radius`` bits.

    ``nodes`` has one row per different fingerprint.  A bucket gives at most one
    link per member, never all pairs.  A bucket of more than ``cell_rows``
    members is dealt out to cells that hold two parts of it each, so that every
    two of its members meet in some task and no task holds them all.  By default
    the number of blocks follows that of the nodes, so that buckets stay small.
    """
    blocks = blocks or bits.blocks_for(nodes.count(), radius)
    filed = nodes.select("node", "fingerprint", F.explode(bits.block_keys(F.col("fingerprint"), radius, blocks)).alias("_key"))
    large = filed.groupBy("_key").count().where(F.col("count") > cell_rows)
    large = large.select("_key", F.ceil(F.col("count") / cell_rows).cast("long").alias("_parts"))
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint", F.lit("part")), parts)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1),
                        lambda other: F.xxhash64("_key", F.least(own, other), F.greatest(own, other)))
    dealt = filed.join(large, "_key", "left").select(
        "node", "fingerprint", F.explode(F.when(parts == 1, F.array("_key")).otherwise(cells)).alias("bucket"))
    sorted_ = dealt.repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
    return sorted_.mapInPandas(_links(radius), "a long, b long")


def _grouped(docs: DataFrame, shingle: int, radius: int, blocks: int | None, id_col: str, text_col: str) -> DataFrame:
    """``row`` (id and hash of the text), ``fingerprint`` and ``first``, the smallest ``row`` of its group, for every row."""
    printed = docs.select(
        _row(id_col, text_col).alias("row"), shingle_fingerprint(F.col(text_col), shingle).alias("fingerprint")).checkpoint()
    own = printed.where(F.col("row.doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("row").alias("first"))
    nodes = own.select(F.col("fingerprint").alias("node"), "fingerprint")
    component = connected_components(near_links(nodes, radius, blocks)).withColumnRenamed("node", "fingerprint")
    named = own.join(component, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = named.groupBy("component").agg(F.min("first").alias("first"))
    return printed.join(named.select("fingerprint", "component").join(first, "component"), "fingerprint", "left").select(
        "row", "fingerprint", F.when(F.col("row.doc_id").isNotNull(), F.col("first")).alias("first"))


def _row(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text"))


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4, blocks: int | None = None, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints that differ in at most ``radius`` bits.  Texts without words
    all have fingerprint 0 and are linked like any others.  Rows without an id
    take part in no link and have a null ``component_id``.
    """
    return _grouped(docs, shingle, radius, blocks, id_col, text_col).select(
        "row.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest id.

    Repeated rows with one id and text count as one; different texts with one id
    are told apart.  Rows without an id stay as they are.
    """
    row = free_name(docs, "row")
    groups = _grouped(docs, shingle, radius, None, id_col, text_col)
    others = groups.where(F.col("row") != F.col("first")).select(F.col("row").alias(row)).distinct()
    named = docs.where(F.col(id_col).isNotNull()).withColumn(row, _row(id_col, text_col))
    named = named.join(others, row, "left_anti").dropDuplicates([row])
    return named.select(*docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
