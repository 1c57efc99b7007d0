"""Debt ledger: apply a change feed of upserts and deletes to a debt snapshot.

The changes of one debt must be applied in ``(changed_at, change_id)`` order,
whatever order they arrive in, and replayed copies must count once.  Instead
of sorting each debt's history, the feed is folded into a handful of
order-insensitive maxima per debt:

* ``last_pos`` / ``last_op`` - the position and kind of the latest change;
* ``delete_pos``           - the position of the latest delete;
* ``amount_at`` / ``apr_at`` - the latest non-null value of each field with its position.

A field's current value is its latest non-null upsert if that came after the
latest delete; a delete resets it otherwise.  Because every part is a ``max``,
the fold is a plain ``groupBy().agg()`` whose partial aggregation collapses a
hot debt on the map side, replayed copies change nothing, and two folds merge
by taking the maxima again - which is what lets the streaming job apply the
feed batch by batch with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENT_DEBT_COLUMNS = ["debt_id", "household_id", "debt_type", "amount", "apr", "opened_at", "last_changed_at"]
FOLD_COLUMNS = ["debt_id", "fold_household_id", "last_pos", "last_op", "delete_pos", "amount_at", "apr_at"]


def _position() -> Column:
    return F.struct(F.col("changed_at").alias("at"), F.col("change_id").alias("id"))


def fold_changes(changes: DataFrame) -> DataFrame:
    """One row per debt summarising its whole change history (see module doc)."""
    op = F.lower(F.trim(F.col("op")))
    pos = _position()
    upsert = op == "upsert"
    return changes.groupBy("debt_id").agg(
        F.max("household_id").alias("fold_household_id"),
        F.max(pos).alias("last_pos"),
        F.max(F.struct(pos.alias("pos"), op.alias("op"))).getField("op").alias("last_op"),
        F.max(F.when(op == "delete", pos)).alias("delete_pos"),
        F.max(F.when(upsert & F.col("amount").isNotNull(),
                     F.struct(pos.alias("pos"), F.col("amount").alias("value")))).alias("amount_at"),
        F.max(F.when(upsert & F.col("apr").isNotNull(),
                     F.struct(pos.alias("pos"), F.col("apr").alias("value")))).alias("apr_at"),
    )


def merge_folds(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two folds of disjoint or overlapping parts of the same feed."""
    both = a.select(*FOLD_COLUMNS).unionByName(b.select(*FOLD_COLUMNS))
    return both.groupBy("debt_id").agg(
        F.max("fold_household_id").alias("fold_household_id"),
        F.max("last_pos").alias("last_pos"),
        F.max(F.struct(F.col("last_pos").alias("pos"), F.col("last_op").alias("op"))).getField("op").alias("last_op"),
        F.max("delete_pos").alias("delete_pos"),
        F.max("amount_at").alias("amount_at"),
        F.max("apr_at").alias("apr_at"),
    )


def _field_value(at: Column, snapshot_value: Column) -> Column:
    deleted = F.col("delete_pos").isNotNull()
    return (
        F.when(~deleted, F.coalesce(at.getField("value"), snapshot_value))
        .when(at.isNotNull() & (at.getField("pos") > F.col("delete_pos")), at.getField("value"))
    )


def finalize(snapshot: DataFrame, fold: DataFrame, keep_unchanged: bool = True) -> DataFrame:
    """Current debt rows from a snapshot and a fold of its change feed.

    With ``keep_unchanged`` false only debts present in the fold are returned
    (the rows an incremental merge has to rewrite).
    """
    snap = snapshot.select(
        "debt_id",
        F.col("household_id").alias("snap_household_id"),
        F.col("debt_type").alias("snap_debt_type"),
        F.col("amount").alias("snap_amount"),
        F.col("apr").alias("snap_apr"),
        F.col("opened_at").alias("snap_opened_at"),
        F.lit(True).alias("in_snapshot"),
    )
    how = "full_outer" if keep_unchanged else "left"
    joined = fold.join(snap, on="debt_id", how=how) if not keep_unchanged else snap.join(fold, on="debt_id", how=how)
    deleted = F.col("delete_pos").isNotNull()
    present = F.when(F.col("last_op").isNotNull(), F.col("last_op") == "upsert").otherwise(
        F.coalesce(F.col("in_snapshot"), F.lit(False)))
    return joined.filter(present).select(
        "debt_id",
        F.coalesce(F.col("snap_household_id"), F.col("fold_household_id")).alias("household_id"),
        F.when(~deleted, F.col("snap_debt_type")).alias("debt_type"),
        _field_value(F.col("amount_at"), F.col("snap_amount")).alias("amount"),
        _field_value(F.col("apr_at"), F.col("snap_apr")).alias("apr"),
        F.when(~deleted, F.col("snap_opened_at")).alias("opened_at"),
        F.col("last_pos").getField("at").alias("last_changed_at"),
    )


def merge_ledger(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The current debt table: the snapshot with every change applied."""
    return finalize(snapshot, fold_changes(changes))
