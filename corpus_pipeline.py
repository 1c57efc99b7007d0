"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote as Parquet, so a stage that fails
can start again without the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surplus_spark.llm import line_dedup, line_quality, packing, pseudonyms, simhash_dedup
from surplus_spark.llm.queries import pseudonym_key, small_batches, vocabulary
from surplus_spark.session import new_work_dir
from surplus_spark.sources.tables import read_table


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of its changed texts, where it has a column for that."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop bad lines, and documents that lose too much or are of poor quality."""
    small_batches(spark)
    return measured(line_quality.keep_good_documents(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that many sites share from all documents but the first that has them."""
    return measured(line_dedup.remove_boilerplate(docs).select(*docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    small_batches(spark)
    return simhash_dedup.keep_one_per_group(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data with pseudonyms."""
    return measured(pseudonyms.replace_personal_data(docs, pseudonym_key(spark)).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise, cut and pack: one row per piece, with its ids and its place in a sequence."""
    small_batches(spark)
    return packing.pack(packing.cut_documents(docs, vocabulary("word_bpe_49k.json"), keep_encoder=False))


STAGES = [
    ("quality rules", clean_lines),
    ("line dedup", remove_shared_lines),
    ("near-duplicates", keep_one_copy),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table of documents in ``root``; the result of the last."""
    docs = read_table(spark, root, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
