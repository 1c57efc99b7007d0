"""Removal of boilerplate lines that spread over many sites, and of repeated passages.

Each different line gets a HyperLogLog sketch of the sites it stands on; partial
sketches merge in the aggregation, so a line on millions of pages costs no more
than one on two.  A sketch settles lines far from the threshold; the few whose
estimate lies within its error are counted exactly.  A line found on enough
sites is boilerplate: it stays in the document with the smallest id that has it
and goes from all others, so nothing that was written is lost altogether.

Short lines repeat by chance, long ones don't: a line of over 50 words is a
repeated passage as soon as a second document has it, on whatever site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surplus_spark.llm.text import SPACES, free_name, spread_join
from surplus_spark.session import new_work_dir

SKETCH_BITS = 9
# Four standard errors of a sketch with 2 ** SKETCH_BITS registers.
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
PASSAGE_WORDS = 50


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """128 bits of a line without the white space around it, and whether it is a passage; null for a blank line."""
    trimmed = F.btrim(line, F.lit(SPACES))
    # So many words have at least a letter and a space each, which settles short lines.
    passage = (F.length(trimmed) > 2 * PASSAGE_WORDS) & (F.regexp_count(trimmed, F.lit(r"[\x20\x09-\x0D]+")) >= PASSAGE_WORDS)
    return F.when(trimmed != "", F.struct(
        F.xxhash64(trimmed).alias("a"), F.xxhash64(F.lit(1), trimmed).alias("b"), passage.alias("passage")))


def row_key(id_: Column, text: Column) -> Column:
    """What tells rows apart, also those without an id or with the same one; rows without an id come last."""
    return F.struct(id_.isNull().alias("no_id"), id_.alias("id"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def boilerplate_lines(found: DataFrame, least_sites: int) -> DataFrame:
    """Keys of the lines in ``found`` (``key``, ``site``, ``row``) that stand on ``least_sites`` sites, and their first row.

    A null site is a site of its own.
    """
    site = F.coalesce(F.concat(F.lit("s"), F.col("site")), F.lit(""))
    sketched = found.groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site, F.lit(SKETCH_BITS))).alias("sites"), F.min("row").alias("first_row"))
    sketched = sketched.where(F.col("sites") >= F.lit(least_sites * (1 - MARGIN))).checkpoint()
    sure = F.col("sites") > F.lit(least_sites * (1 + MARGIN))
    unsure = sketched.where(~sure).select("key", "first_row")
    exact = spread_join(found, unsure.select("key"), "key", "row", "left_semi").select("key", site.alias("site")).distinct()
    exact = exact.groupBy("key").count().where(F.col("count") >= least_sites).select("key")
    return sketched.where(sure).select("key", "first_row").unionByName(unsure.join(exact, "key", "left_semi"))


def remove_boilerplate(
    docs: DataFrame, least_sites: int = 8, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
) -> DataFrame:
    """``docs`` without boilerplate lines and repeated passages; ``lines_removed`` says how many each document lost.

    All rows and columns stay; a document may end up with an empty text.  Lines
    are compared without the white space around them, blank lines always stay,
    and a null text stays null.  Rows with the same id and text are treated
    alike.  A row without an id is the first to have a line only if no row with an
    id has it.
    """
    removed = free_name(docs, "lines_removed")
    key, position, first = "key", "position", "first_row"
    row = row_key(F.col(id_col), F.col(text_col))
    placed = docs.select(row.alias("row"), F.col(site_col).cast("string").alias("site"),
                         F.posexplode(F.transform(lines(F.col(text_col)), line_key)).alias(position, key))
    path = new_work_dir(docs.sparkSession, "lines")
    placed.where(F.col(key).isNotNull()).write.parquet(path)
    placed = docs.sparkSession.read.parquet(path)
    # A line on that many sites occurs at least as often, which a plain count settles for most lines.
    passage = F.col(f"{key}.passage")
    frequent = placed.groupBy(key).count().where(F.col("count") >= F.when(passage, 2).otherwise(least_sites)).select(key)
    frequent = spread_join(placed, frequent, key, "row", "left_semi").checkpoint()
    passages = frequent.where(passage).groupBy(key).agg(F.min("row").alias(first))
    shared = boilerplate_lines(frequent.where(~passage), least_sites).unionByName(passages)
    goes = spread_join(frequent, shared, key, "row").where(~F.col("row").eqNullSafe(F.col(first)))
    dropped = free_name(docs, "dropped")
    drops = goes.groupBy(F.col("row").alias(dropped + "_row")).agg(F.collect_set(position).alias(dropped))
    joined = docs.join(drops, row.eqNullSafe(F.col(dropped + "_row")), "left")
    kept = F.filter(lines(F.col(text_col)), lambda line, i: ~F.array_contains(F.col(dropped), i))
    return joined.select(
        *[F.when(F.col(dropped).isNull(), F.col(c)).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_col else F.col(c)
          for c in docs.columns],
        F.coalesce(F.size(dropped), F.lit(0)).alias(removed))
