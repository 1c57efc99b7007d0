"""Keep the current debt table up to date from the change feed read as a stream.

The stream folds changes per debt with the same order-insensitive maxima as
the batch merge (``operators.ledger``), as a stateful streaming aggregation:
the state store holds one fold row per debt, checkpointed with the query, and
each micro-batch emits the complete fold of every debt it touched (update
mode).  ``foreachBatch`` then upserts those debts into the current table.

The table is divided into buckets by a hash of ``debt_id``.  A batch reads and
writes only the buckets of the debts it touched, as its own numbered version
(``v=<n>/bucket=<k>``), and the current table is every bucket in its newest
complete version.  Buckets that a later batch of the same run has replaced are
removed.  Re-running a batch after a failure rewrites the same version from the
same inputs, so a restart from the checkpoint never loses or double-applies a
change, and because the fold is a maximum, a replayed change is harmless anyway.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surplus_spark.operators import ledger
from surplus_spark.streaming.versions import bucket_paths, committed_versions, remove_paths, version_path


def changes_schema(snapshot: DataFrame) -> str:
    """The feed's columns, with times of the type that the snapshot's times have."""
    time = snapshot.schema["opened_at"].dataType.simpleString()
    return f"change_id bigint, debt_id bigint, household_id bigint, op string, amount double, apr double, changed_at {time}"


def bucket_of(debt_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(debt_id), F.lit(buckets)).cast("int")


def _write(spark: SparkSession, rows: DataFrame, touched: list[int], buckets: int, path: str) -> None:
    """Write the rows by bucket.  A row without a debt stands in every bucket, so that an emptied one is replaced too."""
    marks = spark.createDataFrame([(k,) for k in touched], "bucket int")
    marked = rows.withColumn("bucket", bucket_of(F.col("debt_id"), buckets)).unionByName(marks, allowMissingColumns=True)
    marked.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)


def _ensure_initial(spark: SparkSession, snapshot: DataFrame, table_dir: str, buckets: int) -> None:
    if not committed_versions(spark, table_dir):
        empty = spark.createDataFrame([], ledger.fold_changes(
            spark.createDataFrame([], changes_schema(snapshot))).schema)
        _write(spark, ledger.finalize(snapshot, empty), list(range(buckets)), buckets, version_path(table_dir, 0))


def upsert_batch(spark: SparkSession, snapshot: DataFrame, table_dir: str) -> Callable[[DataFrame, int], None]:
    buckets = len(bucket_paths(spark, table_dir, below=1))
    written: set[str] = set()

    def apply(folds: DataFrame, batch_id: int) -> None:
        target = batch_id + 1
        # Read several times below, while the stream's own state may be worked out once only.
        stored = f"{table_dir}/batch={batch_id}"
        folds.write.mode("overwrite").parquet(stored)
        folds = spark.read.parquet(stored)
        touched = [r[0] for r in folds.select(bucket_of(F.col("debt_id"), buckets)).distinct().collect()]
        if touched:
            paths = bucket_paths(spark, table_dir, below=target)
            replaced = [paths[k] for k in touched]
            rewritten = ledger.finalize(snapshot.join(folds.select("debt_id"), "debt_id", "left_semi"), folds, keep_unchanged=False)
            kept = spark.read.parquet(*replaced).where("debt_id is not null").join(folds.select("debt_id"), "debt_id", "left_anti")
            _write(spark, kept.unionByName(rewritten), touched, buckets, version_path(table_dir, target))
            # Only what this run wrote goes, and only once it is replaced.
            remove_paths(spark, written.intersection(replaced))
            written.difference_update(replaced)
            written.update(f"{version_path(table_dir, target)}/bucket={k}" for k in touched)
        remove_paths(spark, [stored])

    return apply


def run_ledger_stream(spark: SparkSession, snapshot: DataFrame, changes_path: str, table_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, processing_time: str | None = None, buckets: int = 16):
    """Start (or resume) the stream; returns the streaming query handle.

    ``buckets`` counts for a new table only; an existing one keeps its own number.
    """
    _ensure_initial(spark, snapshot, table_dir, buckets)
    reader = spark.readStream.schema(changes_schema(snapshot))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folds = ledger.fold_changes(reader.parquet(changes_path))
    writer = (folds.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(upsert_batch(spark, snapshot, table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def current_debts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current debt table: every bucket in its newest complete version."""
    rows = spark.read.parquet(*bucket_paths(spark, table_dir).values())
    return rows.where("debt_id is not null").select(*ledger.CURRENT_DEBT_COLUMNS)

