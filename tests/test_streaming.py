"""Streams fed in several files and restarted from their checkpoints end
equal to the batch jobs."""

import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surplus_spark.operators import ledger
from surplus_spark.sources.tables import read_table
from surplus_spark.streaming import ledger_stream
from surplus_spark.streaming.versions import bucket_paths


def _write_parts(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in stored order (or that of a column), one folder per part."""
    order = order_col or F.monotonically_increasing_id()
    ranked = df.withColumn("_order", F.lit(0) if order_col else order)
    ranked = ranked.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col or "_order"))).drop("_order")
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(src_dirs, feed):
    os.makedirs(feed, exist_ok=True)
    for d in src_dirs:
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(feed, f"{os.path.basename(d)}-{name}"))


def test_ledger_stream_restart_equals_batch(spark, odd, scratch):
    snapshot = read_table(spark, odd, "debt_accounts")
    changes = read_table(spark, odd, "debt_changes")
    parts = _write_parts(changes, os.path.join(scratch, "parts"), 4, "change_id")
    feed, table, ckpt = (os.path.join(scratch, x) for x in ("feed", "table", "ckpt"))
    _move_in(parts[:2], feed)
    ledger_stream.run_ledger_stream(spark, snapshot, feed, table, ckpt, max_files_per_trigger=1).awaitTermination()
    _move_in(parts[2:], feed)
    ledger_stream.run_ledger_stream(spark, snapshot, feed, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, ledger_stream.current_debts(spark, table).collect()))
    expected = sorted(map(tuple, ledger.merge_ledger(snapshot, changes).collect()))
    assert got == expected


def test_ledger_batches_rewrite_only_their_buckets(spark, scratch):
    snapshot = spark.createDataFrame([(i, 1, "auto_loan", 5.0, 0.1, None) for i in range(200)],
                                     "debt_id long, household_id long, debt_type string, amount double, apr double, opened_at timestamp_ntz")
    table = f"{scratch}/table"
    ledger_stream._ensure_initial(spark, snapshot, table, 16)
    first = bucket_paths(spark, table)
    apply = ledger_stream.upsert_batch(spark, snapshot, table)
    where = {r.debt_id: r.k for r in snapshot.select("debt_id", ledger_stream.bucket_of(F.col("debt_id"), 16).alias("k")).collect()}
    changes = spark.createDataFrame([(1, 3, 1, "delete", None, None), (2, 4, 1, "upsert", 7.0, None)],
                                    "change_id long, debt_id long, household_id long, op string, amount double, apr double").withColumn(
        "changed_at", F.to_timestamp_ntz(F.lit("2026-01-01 00:00:00")))
    for batch in (0, 1):
        apply(ledger.fold_changes(changes), batch)
        now = bucket_paths(spark, table)
        assert {k for k in first if first[k] != now[k]} == {where[3], where[4]}
        debts = {r.debt_id: r.amount for r in ledger_stream.current_debts(spark, table).collect()}
        assert len(debts) == 199 and debts[4] == 7.0 and 3 not in debts
    # The first batch's files have been replaced by the second's.
    assert not [name for name in os.listdir(f"{table}/v=000000000001") if name.startswith("bucket=")]
    only = [i for i in where if where[i] == where[3]]
    every = spark.createDataFrame([(10 + i, d, 1, "delete") for i, d in enumerate(only)], "change_id long, debt_id long, household_id long, op string")
    gone = every.selectExpr("*", "cast(null as double) amount", "cast(null as double) apr", "timestamp_ntz'2026-02-01' changed_at")
    apply(ledger.fold_changes(gone), 2)
    left = {r.debt_id for r in ledger_stream.current_debts(spark, table).collect()}
    assert left == set(where) - set(only) - {3}
