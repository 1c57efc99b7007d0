"""64-bit SimHash votes and the search tables for a Hamming radius, as column expressions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
LANES = 0x0000000100000001


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def vote(terms: DataFrame, keys: list[str], hash_col: str, weight_col: str | None = None) -> DataFrame:
    """One row per ``keys`` with ``fingerprint``: bit i is set where terms whose hash
    has bit i outweigh those whose hash lacks it.  A null hash has no vote, and
    without votes the fingerprint is 0.

    Two counters of 32 bits share a long, so 32 sums count all 64 bits, and the
    partial sums of a task are all that a shuffle carries.
    """
    h = F.col(hash_col)
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    sums = [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(LANES)) * weight).alias(f"_v{i}") for i in range(32)]
    total = F.sum(F.when(h.isNotNull(), weight)).alias("_total")
    tallied = terms.groupBy(*keys).agg(total, *sums)
    value = F.lit(0).cast("long")
    for i in range(32):
        low = F.col(f"_v{i}").bitwiseAND(F.lit(0xFFFFFFFF))
        high = F.shiftrightunsigned(F.col(f"_v{i}"), 32)
        for bit, votes in ((i, low), (i + 32, high)):
            value = value.bitwiseOR(F.when(votes * 2 > F.col("_total"), F.lit(_signed(1 << bit))).otherwise(F.lit(0)))
    return tallied.select(*keys, value.alias("fingerprint"))


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def block_masks(radius: int, blocks: int) -> list[int]:
    """Masks of all choices of ``blocks - radius`` blocks out of ``blocks``.

    Fingerprints that differ in at most ``radius`` bits agree on at least one mask.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("a search needs more blocks than the radius, and at most 64")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(parts, blocks - radius)]


def blocks_for(fingerprints: int, radius: int, per_bucket: int = 64) -> int:
    """The fewest blocks whose search tables put ``per_bucket`` unrelated fingerprints or less into a bucket."""
    for blocks in range(radius + 2, 2 * radius + 4):
        if fingerprints >> BITS * (blocks - radius) // blocks <= per_bucket:
            return blocks
    return 2 * radius + 4


def block_keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """One key per table of the search; equal keys make two fingerprints candidates."""
    masks = block_masks(radius, blocks)
    return F.array(*[F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
