"""Monthly revenue, expenses and net from the ledger and a gift list."""

import datetime as dt

from spark_marts.plans.ledger import monthly_finances

TXN_SCHEMA = "id bigint, subledger_id bigint, date date, amount_cents bigint, txn_code string, source_type string"
GIFT_SCHEMA = "gift_id bigint, txn_code string, amount_cents bigint, received_on date, pledged_on date"


def d(m, day=5):
    return dt.date(2026, m, day)


def test_sources_expenses_and_pledges(spark):
    txns = spark.createDataFrame([
        (1, None, d(6), 500, "TXN-700-1", "fiscal_fee"),
        (2, None, d(6), 2000, "TXN-200-2", "ach_transfer"),       # settled gift: counted once, as the gift
        (3, None, d(6), 300, "TXN-200-3", "ach_transfer"),
        (4, None, d(6), -700, "TXN-100-4", "card_charge"),
        (5, 9, d(6), -50, "TXN-100-5", "card_charge"),           # card subledger: not the main ledger
        (6, None, d(6), -900, "TXN-500-6", "book_transfer"),     # transfer leg
        (7, None, d(6), 900, "TXN-500-6", "book_transfer"),
        (8, None, None, 100, None, "wire"),                      # no date
        (9, None, d(7), -100, None, None),
    ], TXN_SCHEMA)
    gifts = spark.createDataFrame([
        (1, "TXN-200-2", 2000, d(6), d(5)),
        (2, None, 4000, None, d(3)),                             # pledged in a month with no ledger rows
        (3, None, 100, None, None),                              # neither received nor pledged
    ], GIFT_SCHEMA)
    got = {r["month"]: r.asDict() for r in monthly_finances(txns, gifts).collect()}
    assert set(got) == {d(3, 1), d(6, 1), d(7, 1)}
    june = got[d(6, 1)]
    assert (june["revenue_fees"], june["revenue_gifts"], june["revenue_other"]) == (500, 2000, 300)
    assert (june["revenue_total"], june["expenses_total"], june["net_cents"]) == (2800, 700, 2100)
    march = got[d(3, 1)]
    assert (march["revenue_awaiting_receipt"], march["revenue_total"], march["net_cents"]) == (4000, 0, 0)
    assert got[d(7, 1)]["net_cents"] == -100
    assert set(r["month"] for r in monthly_finances(txns, gifts, year=2025).collect()) == set()
