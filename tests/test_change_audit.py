"""The audit of late changes against merging the ledger again without each of them."""

import datetime as dt
import random

import pytest

from surplus_spark.operators import change_audit, ledger
from surplus_spark.plans import portfolio_jobs
from surplus_spark.sources.tables import read_table

SNAPSHOT = "debt_id long, household_id long, debt_type string, amount double, apr double, opened_at timestamp_ntz"
CHANGES = "change_id long, debt_id long, household_id long, op string, amount double, apr double, changed_at timestamp_ntz"
START = dt.datetime(2026, 1, 1)


def merged(stored, changes):
    """One debt's ledger row, or None, by applying the changes in the order of their dates."""
    row = None if stored is None else (stored["debt_type"], stored["amount"], stored["apr"], stored["opened_at"], None)
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        if c["op"].strip().lower() == "delete":
            row = None
        else:
            kind, amount, apr, opened, _ = row or (None,) * 5
            row = (kind, amount if c["amount"] is None else c["amount"], apr if c["apr"] is None else c["apr"], opened, c["changed_at"])
    return row


def plain_audit(snapshot, changes):
    stored = {s["debt_id"]: s for s in snapshot}
    unique = {c["change_id"]: c for c in changes}
    by_debt = {}
    for c in sorted(unique.values(), key=lambda c: c["change_id"]):
        by_debt.setdefault(c["debt_id"], []).append(c)
    out = {}
    for debt, own in by_debt.items():
        full, latest = merged(stored.get(debt), own), None
        for i, c in enumerate(own):
            if latest is not None and latest > c["changed_at"]:
                rest = merged(stored.get(debt), own[:i] + own[i + 1:])
                out[c["change_id"]] = (latest, (latest - c["changed_at"]).total_seconds() / 86400, rest == full)
            latest = max(latest or c["changed_at"], c["changed_at"])
    return out


def compare(found, expected):
    rows = {r.change_id: (r.overtaken_at, r.days_late, r.ignored) for r in found.collect()}
    assert rows.keys() == expected.keys()
    for key, (at, days, ignored) in expected.items():
        assert rows[key][0] == at and rows[key][1] == pytest.approx(days) and rows[key][2] == ignored, key


@pytest.mark.parametrize("block", [3, 100_000])
def test_audit_of_made_up_changes(spark, block):
    pick = random.Random(31)
    snapshot = [dict(debt_id=d, household_id=1, debt_type=pick.choice(["auto_loan", None]), amount=pick.choice([5.0, None]), apr=0.1,
                     opened_at=pick.choice([START, None])) for d in range(0, 60, 2)]
    changes = []
    for i in range(600):
        upsert = pick.random() < 0.75
        changes.append(dict(change_id=i, debt_id=pick.randrange(60), household_id=1, op=pick.choice(["upsert", " Upsert"]) if upsert else "delete",
                            amount=pick.choice([5.0, 6.0, None]) if upsert else None, apr=pick.choice([0.1, 0.2, None]) if upsert else None,
                            changed_at=START + dt.timedelta(hours=pick.randrange(30))))
    found = change_audit.late_changes(spark.createDataFrame(snapshot, SNAPSHOT), spark.createDataFrame(changes + changes[:50], CHANGES), block)
    expected = plain_audit(snapshot, changes)
    assert len({ignored for *_, ignored in expected.values()}) == 2
    compare(found, expected)


def test_audit_of_tables(spark, odd):
    snapshot = [r.asDict() for r in read_table(spark, odd, "debt_accounts").collect()]
    changes = [r.asDict() for name in ("debt_changes", "debt_backfill") for r in read_table(spark, odd, name).collect()]
    compare(portfolio_jobs.ledger_change_audit(spark, odd), plain_audit(snapshot, changes))


def test_plain_merge_equals_the_ledger(spark, odd):
    """The comparison above rests on the same rules as the ledger."""
    snapshot, changes = read_table(spark, odd, "debt_accounts"), read_table(spark, odd, "debt_changes")
    stored = {r.debt_id: r.asDict() for r in snapshot.collect()}
    by_debt = {}
    for r in changes.dropDuplicates(["change_id"]).collect():
        by_debt.setdefault(r.debt_id, []).append(r.asDict())
    expected = {d: row for d in stored.keys() | by_debt.keys() if (row := merged(stored.get(d), by_debt.get(d, []))) is not None}
    found = {r.debt_id: r for r in ledger.merge_ledger(snapshot, changes).collect()}
    assert found.keys() == expected.keys()
    for debt, (kind, amount, apr, opened, _) in expected.items():
        assert (found[debt].debt_type, found[debt].amount, found[debt].apr, found[debt].opened_at) == (kind, amount, apr, opened)
