"""Audit of late debt changes: which came after a later-dated change, and which of them the ledger ignores.

Whether a change counts shows when the ledger is merged without it.  That is known from
the two latest values of each field and the two latest deletes of its debt, since the
runner-up takes over from a change that is left out; nothing is merged again.

A few debts have a large part of all changes, so the changes of a debt are worked
through in blocks of consecutive change ids, and only each block's summary is combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surplus_spark.operators.service_reports import seconds_between

BLOCK_IDS = 100_000


def _latest_two(values: Column) -> Column:
    return F.slice(F.sort_array(values, asc=False), 1, 2)


def overtaken(changes: DataFrame, block_ids: int = BLOCK_IDS) -> DataFrame:
    """``changes`` with ``block`` and ``overtaken_at``: the latest ``changed_at`` among the debt's changes with smaller ids."""
    blocks = changes.withColumn("block", F.floor(F.col("change_id") / block_ids))
    before = Window.partitionBy("debt_id", "block").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("debt_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    latest = blocks.groupBy("debt_id", "block").agg(F.max("changed_at").alias("latest")).withColumn("latest", F.max("latest").over(earlier))
    inside = blocks.withColumn("overtaken_at", F.max("changed_at").over(before))
    return inside.join(latest, ["debt_id", "block"]).withColumn("overtaken_at", F.greatest("overtaken_at", "latest")).drop("latest")


def effective_changes(snapshot: DataFrame, changes: DataFrame, block_ids: int = BLOCK_IDS) -> DataFrame:
    """``effective_id`` of every change without which its debt's row in the ledger would differ, of those that aren't
    the debt's latest change."""
    at = F.struct(F.col("changed_at").alias("at"), F.col("change_id").alias("id"))
    op = F.lower(F.trim("op"))
    fields = {name: F.when((op == "upsert") & F.col(name).isNotNull(), F.struct(at.alias("pos"), F.col(name).alias("value")))
              for name in ("amount", "apr")}
    fields["delete"] = F.when(op == "delete", F.struct(at.alias("pos")))
    blocks = changes.groupBy("debt_id", F.floor(F.col("change_id") / block_ids)).agg(
        F.max(F.struct(at.alias("pos"), op.alias("op"))).alias("last"), *[_latest_two(F.collect_list(c)).alias(n) for n, c in fields.items()])
    debts = blocks.groupBy("debt_id").agg(
        F.max("last")["op"].alias("last_op"), *[_latest_two(F.flatten(F.collect_list(n))).alias(n) for n in fields])
    stored = snapshot.select("debt_id", *[F.col(c).alias(f"stored_{c}") for c in ("amount", "apr", "debt_type", "opened_at")])
    rows = debts.where(F.col("last_op") == "upsert").join(stored, "debt_id", "left")

    def value(name: str, place: int, delete: int) -> Column:
        """The field's value if its latest ``place`` changes, and the debt's latest ``delete`` deletes, had never come."""
        last, deleted = F.get(name, F.lit(place)), F.get("delete", F.lit(delete))["pos"]
        return F.when(deleted.isNull(), F.coalesce(last["value"], F.col(f"stored_{name}"))).when(last["pos"] > deleted, last["value"])

    def differs(a: Column, b: Column) -> Column:
        return ~a.eqNullSafe(b)

    only_delete = F.size("delete") == 1
    undone = (differs(value("amount", 0, 0), value("amount", 0, 1)) | differs(value("apr", 0, 0), value("apr", 0, 1))
              | only_delete & (F.col("stored_debt_type").isNotNull() | F.col("stored_opened_at").isNotNull()))
    decisive = [F.when(differs(value(n, 0, 0), value(n, 1, 0)), F.get(n, F.lit(0))["pos"]["id"]) for n in ("amount", "apr")]
    decisive.append(F.when(undone, F.get("delete", F.lit(0))["pos"]["id"]))
    return rows.select(F.explode(F.array_distinct(F.array_compact(F.array(*decisive)))).alias("effective_id"))


def late_changes(snapshot: DataFrame, changes: DataFrame, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per change that arrived after a later-dated change of its debt.

    Changes arrive in the order of ``change_id``, and repeated copies count once.
    ``ignored`` says that the merged ledger is the same without the change.
    """
    once = changes.dropDuplicates(["change_id"])
    late = overtaken(once, block_ids).where(F.col("overtaken_at") > F.col("changed_at"))
    effective = effective_changes(snapshot, once, block_ids)
    return late.join(effective, F.col("change_id") == F.col("effective_id"), "left").select(
        "change_id", "debt_id", "household_id", "op", "changed_at", "overtaken_at",
        (seconds_between(F.col("changed_at"), F.col("overtaken_at")) / 86400).alias("days_late"),
        F.col("effective_id").isNull().alias("ignored"))
