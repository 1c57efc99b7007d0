"""Jobs that apply one operator to a whole table and return its full result.

Each takes a session and the folder that holds ``documents.parquet`` and
``pages.parquet``.  Vocabulary files are read from the folder ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surplus_spark.llm import (bits, byte_bpe, license_scan, line_dedup, line_quality, ngram_lm, packing, pseudonyms, ranked_search,
                               simhash_dedup, substring_dedup, text, token_alignment, warc)
from surplus_spark.session import new_work_dir
from surplus_spark.sources.tables import read_table

PSEUDONYM_KEY = "spark.surplus.pseudonymKey"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The key that the session sets, so that runs stay linked, or else one made for this run."""
    return spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Python workers take fewer documents at a time than Spark's 10,000 rows, since texts are long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC files, read them back, and list what each page became."""
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    records = warc.read_warc(warc.write_warc(pages, new_work_dir(spark, "warc")))
    page = F.substring_index("record_id", ":", -1).cast("long")
    return records.select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"), "url")


def remove_site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that many sites share, and how many lines each lost."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "source"])
    return line_dedup.remove_boilerplate(docs)


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document, with labels, places and spans."""
    found = license_scan.scan_licenses(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score", "spans")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2,048, with a checksum of the tokens."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    pieces = packing.cut_documents(docs, vocabulary("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = ngram_lm.score_documents(read_table(spark, root, "documents", ["doc_id", "text"]), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level token count of every document, and checksums of its ids and of the text decoded from them."""
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken")))
    docs = text.id_and_text(read_table(spark, root, "documents"), "doc_id", "text")
    return docs.select("doc_id", byte_bpe.token_digests(F.col("text"), bpe).alias("found")).select("doc_id", "found.*")


def pseudonymise_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonyms.replace_personal_data(read_table(spark, root, "documents", ["doc_id", "text"]), pseudonym_key(spark))


def assess_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, line rules and verdict of every document."""
    return line_quality.quality_report(read_table(spark, root, "documents", ["doc_id", "text"])).drop("text")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    groups = simhash_dedup.near_duplicate_groups(read_table(spark, root, "documents", ["doc_id", "text"]))
    return groups.select("doc_id", bits.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, scored by how often they do in all documents."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return token_alignment.align_documents(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document and a checksum of what is left without passages of earlier documents."""
    kept = substring_dedup.remove_substrings(read_table(spark, root, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search.search(
        read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark", ["item_id", "text"]))
