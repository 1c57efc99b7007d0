"""Ranked lexical search: the best documents for each query, by term frequency and rarity.

Documents are searched in shards.  A shard has a posting list for every term of the
queries, with what the term adds to a document's score (its impact), and a sparse
table over each list that gives the largest impact between any two places at once.
The sum of the largest impacts bounds every score in an interval of documents.  The
search always takes up the interval with the best bound, scores the document with
the largest impact in it, and splits the interval there, until no interval can still
reach the best ``k``.  A short interval is scored as a whole.  The best of all shards
are then ranked together.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surplus_spark.llm.license_scan import split_words
from surplus_spark.llm.text import id_and_text
from surplus_spark.session import new_work_dir

SHARD_DOCS = 1 << 14
SHORT = 512
QUERY_CHARS = 2_000_000
# Score constants: scale of an impact, saturation of the term frequency, and share of the length norm in percent.
SCALE, SATURATION, NORM = 10**9, 8, 90


class SparseTable:
    """The place of the largest value in any range, in constant time; the first on ties."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.rows = [np.arange(len(values))]
        step = 1
        while 2 * step <= len(values):
            left, right = self.rows[-1][:-step], self.rows[-1][step:]
            self.rows.append(np.where(values[right] > values[left], right, left))
            step *= 2

    def largest(self, start: int, end: int) -> int:
        """Place of the largest value in ``[start, end)``, which must hold one."""
        level = (end - start).bit_length() - 1
        left, right = int(self.rows[level][start]), int(self.rows[level][end - (1 << level)])
        return right if self.values[right] > self.values[left] else left


class Shard:
    """Posting lists of some documents, which are numbered by ascending id.

    ``doc``, ``term`` and ``impact`` have one entry per posting.
    """

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int) -> None:
        order = np.lexsort((doc, term))
        term, doc, impact = term[order], doc[order], impact[order]
        different, first = np.unique(term, return_index=True)
        self.docs = docs
        self.lists = {t: (doc[i:j], impact[i:j], SparseTable(impact[i:j]))
                      for t, i, j in zip(different.tolist(), first.tolist(), [*first[1:].tolist(), len(term)])}

    def best(self, terms: list[int], k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, document) with a score above 0; the smaller document on ties."""
        lists = [self.lists[t] for t in terms if t in self.lists]
        found: list[tuple[int, int]] = []
        open_: list[tuple[int, int, int, int]] = []

        def bound(start: int, end: int) -> None:
            """Put an interval of documents up for search, with its bound and the document to split it at."""
            total, most, at = 0, 0, -1
            for docs, impacts, table in lists:
                i, j = np.searchsorted(docs, (start, end))
                if i < j:
                    place = table.largest(int(i), int(j))
                    total += (impact := int(impacts[place]))
                    if impact > most:
                        most, at = impact, int(docs[place])
            # Intervals of small documents come first on ties, since they win them.
            if total and not (len(found) == k and (total, -start) <= found[0]):
                heapq.heappush(open_, (-total, start, end, at))

        bound(0, self.docs)
        while open_:
            total, start, end, at = heapq.heappop(open_)
            if len(found) == k and (-total, -start) <= found[0]:
                if -total < found[0][0]:
                    break
                continue
            short = end - start <= SHORT
            first, last = (start, end) if short else (at, at + 1)
            scores = np.zeros(last - first, np.int64)
            for docs, impacts, _ in lists:
                i, j = np.searchsorted(docs, (first, last))
                scores[docs[i:j] - first] += impacts[i:j]
            for place in np.argsort(-scores, kind="stable")[:k].tolist():
                if scores[place]:
                    heapq.heappush(found, (int(scores[place]), -first - place))
                    if len(found) > k:
                        heapq.heappop(found)
            if short:
                continue
            bound(start, at)
            bound(at + 1, end)
        return [(score, -doc) for score, doc in sorted(found, reverse=True)]


def _matches(terms: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: its number of terms, and those of ``terms`` in it with their frequency."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, numbers, times = [], [0], [], []
            for text in batch.column(1):
                words = split_words(text.as_py())
                found = Counter(filter(terms.__contains__, words))
                sizes.append(len(words))
                numbers += map(terms.__getitem__, found)
                times += found.values()
                ends.append(len(numbers))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, kind)) for v, kind in ((numbers, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "size", "terms", "times"])

    return run


def _search(
    queries: list[tuple], weights: np.ndarray, rows: int, total: int, k: int, item_type: pa.DataType,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best ``k`` documents of each shard for every query."""
    def searched(shard: pa.Table) -> pa.RecordBatch:
        shard = shard.sort_by("doc_id")
        sizes = shard.column("size").to_numpy()
        norm = 100 - NORM + NORM * sizes * rows // total
        postings = [shard.column(c).combine_chunks() for c in ("terms", "times")]
        term, times = (p.flatten().to_numpy() for p in postings)
        doc = np.repeat(np.arange(len(sizes)), np.diff(postings[0].offsets.to_numpy()))
        impact = weights[term] * (SCALE * times // (1000 * times + SATURATION * norm[doc]))
        index = Shard(doc, term, impact, len(sizes))
        found = [(i, score, at) for i, (_, terms) in enumerate(queries) for score, at in index.best(terms, k)]
        items = pa.array([queries[i][0] for i, _, _ in found], item_type)
        ids = shard.column("doc_id").combine_chunks().take(pa.array([at for _, _, at in found], pa.int64()))
        return pa.RecordBatch.from_arrays([items, ids, pa.array([s for _, s, _ in found], pa.int64())], names=["item_id", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SHARD_DOCS:
                yield searched(pa.Table.from_batches(held))
                held = []
        if held:
            yield searched(pa.Table.from_batches(held))

    return run


def _search_block(texts: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best ``k`` documents of every shard for one block of queries."""
    spark = texts.sparkSession
    asked: dict[object, set[bytes]] = {}
    for row in queries.collect():
        asked.setdefault(row["item_id"], set()).update(split_words(row["text"]))
    terms = {word: i for i, word in enumerate(sorted(set().union(*asked.values())))}
    path = new_work_dir(spark, "postings")
    id_type, item_type = (t.schema[0].dataType.simpleString() for t in (texts, queries))
    texts.mapInArrow(_matches(terms), f"doc_id {id_type}, size bigint, terms array<int>, times array<bigint>").write.parquet(path)
    postings = spark.read.parquet(path)
    rows, total = postings.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    frequency = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * rows + 2) / (2 * frequency.get(i, 0) + 1))) for i in range(len(terms))], np.int64)
    numbered = [(item, sorted(terms[w] for w in words)) for item, words in asked.items()]
    named = postings.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    arrow_type = queries.limit(0).toArrow().schema.field("item_id").type
    return named.mapInArrow(_search(numbered, weights, rows, total, k, arrow_type), f"item_id {item_type}, doc_id {id_type}, score bigint")


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII, with A-Z in lower case.  Equal scores rank by ascending id.  Documents
    with no term of a query aren't found, so a query may have fewer than ``k``
    results, or none if its text is null or empty.  Queries with one id count as
    one query with the terms of all.  Documents without an id count in the
    statistics, but can't be named and aren't returned; rows with the same id are
    ranked one by one.  Queries go out to the tasks in blocks of bounded size.
    """
    texts, items = id_and_text(docs, id_col, text_col), id_and_text(queries, query_id, query_text).withColumnRenamed("doc_id", "item_id")
    blocks = (items.agg(F.sum(F.length("text") + 16)).first()[0] or 0) // QUERY_CHARS + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(texts, items.where(block == i), k) for i in range(blocks)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
