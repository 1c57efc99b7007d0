"""SimHash fingerprints of whole documents, and the search for near ones.

The terms of a document are its pairs of neighbouring words (a text of one word
is its own term).  Every occurrence votes with the weight of its length in
characters, as longer terms say more about a text than pairs of short function
words.  Everything here is DataFrame code that stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surplus_spark.llm import bits
from surplus_spark.llm.text import words


def weighted_terms(w: Column) -> Column:
    """Array of (hash, weight), one entry per pair of neighbouring words of the array ``w``."""
    pairs = F.greatest(F.size(w) - 1, F.lit(1))
    return F.zip_with(F.slice(w, 1, pairs), F.slice(w, 2, pairs), lambda a, b: F.struct(
        F.xxhash64(a, b).alias("hash"),
        (F.length(a) + F.coalesce(F.length(b), F.lit(0))).alias("weight"),
    ))


def fingerprint(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (long), one row per distinct ``keys``.

    ``keys`` must tell rows apart; rows equal in them vote together.  Null, empty
    and blank texts get fingerprint 0.  Equal texts get equal fingerprints.
    """
    split = texts.select(*keys, words(F.lower(F.col(text_col))).alias("_words"))
    terms = split.select(*keys, F.explode_outer(weighted_terms(F.col("_words"))).alias("_term"))
    terms = terms.select(*keys, F.col("_term.hash").alias("_hash"), F.col("_term.weight").alias("_weight"))
    return bits.vote(terms, keys, "_hash", "_weight")


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine similarity of two texts' weighted terms, from 0 to 1."""
    return F.greatest(F.cos(bits.distance(a, b) * (3.141592653589793 / bits.BITS)), F.lit(0.0))


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All different fingerprints within ``radius`` bits of each query's.

    Both tables have a ``fingerprint`` column; repeated values count once.  The
    result has ``fingerprint`` (the query's), ``near`` and ``bits`` (their
    distance, 0 for itself).  Each fingerprint is filed under every choice of
    ``blocks - radius`` of its blocks; two within the radius share at least one.
    """
    def filed(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return distinct.select(name, F.explode(bits.block_keys(F.col(name), radius, blocks)).alias("_key"))

    apart = bits.distance(F.col("_query"), F.col("_near"))
    found = filed(queries, "_query").join(filed(fingerprints, "_near"), "_key").where(apart <= radius)
    return found.select(F.col("_query").alias("fingerprint"), F.col("_near").alias("near"), apart.alias("bits")).distinct()
