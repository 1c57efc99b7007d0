"""Words and texts as the operators read them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space, as an array; empty for null, empty and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.filter(F.split(trimmed, r"[\x20\x09-\x0D]+", -1), lambda w: w != "")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Exactly two columns, ``doc_id`` and ``text``, with a null text read as empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def spread_join(many: DataFrame, few: DataFrame, key: str, row: str, how: str = "inner", parts: int = 32) -> DataFrame:
    """``many`` joined to ``few``, which has one row per ``key``.

    The rows of a key are dealt to ``parts`` tasks by their column ``row``, each with
    its copy of the row in ``few``, so that no frequent key ends up in a single task.
    """
    part = "_part"
    dealt = many.withColumn(part, F.pmod(F.xxhash64(row), F.lit(parts)).cast("int"))
    copies = few.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [key, part], how).drop(part)


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that ``df`` doesn't use yet."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def slices(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about ``chars`` characters each, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(np.array(pc.utf8_length(batch.column(1)).to_numpy(zero_copy_only=False), np.int64))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(int(np.searchsorted(sizes, before + chars, "right")), start + 1)
            yield batch.slice(start, end - start)
            start = end


def compressed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def decompressed(data: bytes, kind: str | type) -> np.ndarray:
    return np.frombuffer(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read(), kind)
