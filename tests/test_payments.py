"""Matched payments, shared costs and spread grants against plain Python, on small made-up ledgers."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from spark_marts.operators import matching
from spark_marts.plans import payments as P

DAY = dt.date(2026, 6, 1)
LEDGER = "id long, event_id long, subledger_id long, date date, amount_cents long, txn_code string, memo string, friendly_memo string, custom_memo string, source_type string"


def day(n):
    return DAY + dt.timedelta(days=n)


def in_order(candidates):
    """Take candidates (order, left, right) one by one while both are free."""
    left, right, out = set(), set(), {}
    for order, a, b in sorted(candidates):
        if a not in left and b not in right:
            left.add(a)
            right.add(b)
            out[a] = (b, order)
    return out


def code_of(link):
    text = (link or "").partition("/txn/")[2]
    for end in "/?#":
        text = text.split(end)[0]
    return text.lower()


@pytest.mark.parametrize("seed", range(2))
def test_outside_payments_match_in_order(spark, seed):
    rng = random.Random(seed)
    pays = [(i, rng.choice([1, 2, None]), day(rng.randrange(12)), rng.choice([100, 200, 0]), None, rng.choice([None, "", f"https://b.example/txn/txn-1-{rng.randrange(30)}/?x#y", "https://b.example/txn//TXN-1-1"]), rng.choice([None, False, True]))
            for i in range(150)]
    txns = [(i, rng.choice([1, 2, None]), rng.choice([None, None, 5]), day(rng.randrange(12)), -rng.choice([100, 200]), rng.choice([None, f"TXN-1-{rng.randrange(30)}"]), "", None, None, "wire") for i in range(120)]
    got = P.match_outside_payments(spark.createDataFrame(pays, "id long, event_id long, paid_on date, amount_cents long, description string, link string, ignored boolean"), spark.createDataFrame(txns, LEDGER))
    use, rows = [p for p in pays if p[3] > 0 and not p[6]], [t for t in txns if t[2] is None]
    first = in_order(((abs((p[2] - t[3]).days), p[0], t[0]), p[0], t[0]) for p in use for t in rows if t[5] and code_of(p[5]) == t[5].lower())
    done = {b for b, _ in first.values()}
    then = in_order(((abs((p[2] - t[3]).days), p[0], t[0]), p[0], t[0]) for p in use for t in rows if p[0] not in first and t[0] not in done
                    and p[1] is not None and p[1] == t[1] and p[3] == -t[4] and abs((p[2] - t[3]).days) <= 3)
    want = {p[0]: (None, None, None) for p in use} | {a: (b, "code", o[0]) for a, (b, o) in first.items()} | {a: (b, "amount_and_date", o[0]) for a, (b, o) in then.items()}
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert first and then


def test_one_sided_keys_yield_few_candidates(spark):
    """A key with many rows on one side only keeps as many as can find a partner."""
    many = spark.createDataFrame([(i, day(0), "k") for i in range(2000)], "id long, date date, k string")
    few = spark.createDataFrame([(1, day(1), "k"), (2, day(2), "k")], "id long, date date, k string")
    assert matching._candidates(many, few, ["k"], 3).count() == 4
    assert {tuple(r) for r in matching.match_nearest(many, few, ["k"], 3).collect()} == {(0, 1, 1), (1, 2, 2)}


def test_reimbursements_and_shared_costs(spark):
    orgs = spark.createDataFrame([(1, "hq"), (2, "hq"), (3, "program")], "id long, category string")
    txns = spark.createDataFrame([
        (1, 1, None, day(0), -9500, "a", "wire", None, None, "wire"), (2, 1, None, day(0), -500, "b", "wire", None, None, "wire"), (3, 2, None, day(0), -700, "c", "AI-LAB", None, None, "wire"),
        (4, 3, None, day(0), -700, "d", "wire", None, None, "wire"), (5, 2, None, day(9), -700, "e", "CLOUDHOST", None, None, "card_charge"), (6, 2, None, day(9), 40, "f", "BOUNTY PAYOUT", None, None, "card_charge"),
        (7, 1, None, day(20), -50, "g", "wire", None, None, "wire"), (8, 1, None, day(20), -50, "h", "wire", None, None, "wire")], LEDGER)
    payouts = spark.createDataFrame([(1, day(2), 10_000, "Ana", " "), (2, day(-1), 700, "Bo", "Trip"), (3, day(1), 700, "Cy", None), (4, day(21), 100, "Di", None)],
                                    "id long, date date, amount_cents long, recipient_name string, payment_for string")
    got = {tuple(r) for r in P.match_reimbursements(txns, orgs, payouts).collect()}
    assert got == {(1, 1, "dominant", day(0), 9500), (3, 2, "exact", day(0), 700)}
    assert {tuple(r) for r in P.shared_costs(txns, orgs, payouts).collect()} == {
        ("payout:1", "reimbursements", 1, day(0), "Ana", 9500), ("payout:2", "reimbursements", 2, day(0), "Trip", 700), ("ledger:5", "servers", 2, day(9), "CloudHost", 700)}


def test_grants_sum_to_their_funding(spark):
    rng = random.Random(1)
    fundings = [(i, rng.choice([1, 2, 3, None]), day(rng.randrange(90)), rng.randrange(1, 500)) for i in range(12)] + [(50, 6, day(0), 100), (51, 6, day(40), 100), (52, 6, day(70), 100)]
    txns = [(i, 1, rng.choice([1, 2, 3, 4]), day(rng.randrange(90)), rng.randrange(-300, 40), "c", "", None, None, "card_charge") for i in range(60)] + [(99, 1, 6, day(1), -100, "c", "", None, None, "card_charge")]
    grants = [(1, 1, 7), (2, 1, 8), (3, 6, 9)]
    rows = P.allocate_grants(spark.createDataFrame(txns, LEDGER), spark.createDataFrame(grants, "id long, subledger_id long, event_id long"),
                             spark.createDataFrame(fundings, "id long, subledger_id long, date date, amount_cents long")).collect()
    funding, bought = defaultdict(int), defaultdict(int)
    for r in rows:
        funding[r["subledger_id"]] += r["cents"]
        bought[r["transaction_id"]] += r["cents"]
    assert funding == {s: sum(f[3] for f in fundings if f[1] == s) for s in funding}
    assert {k: v for k, v in bought.items() if k is not None} == {t[0]: -t[4] for t in txns if t[4]}
    # A hundred cents over three equal months: the first takes the odd cent.
    assert [r["cents"] for r in sorted(rows, key=lambda r: r["month"]) if r["transaction_id"] == 99] == [34, 33, 33]
    assert {(r["grant_id"], r["org_id"]) for r in rows if r["subledger_id"] == 1} == {(1, 7)}
