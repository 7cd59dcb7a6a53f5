"""Who paid for what: payments tied to the ledger rows that record them, shared costs, and card purchases spread over their funding.

Each match uses a row once, so no money is counted twice. Amounts are integer cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.lineage import cut_lineage
from ..operators.matching import match_nearest
from ..sources.tables import read_table
from .ledger import classify_memo_vendors, main_ledger

MATCH_DAYS = 3
#: A cost stands for its day's total if it makes up this share of it, in percent.
DOMINANT_PERCENT = 90
#: Memo categories of costs that serve all programs.
SHARED_CATEGORIES = ("bounties", "servers", "ai")


def match_outside_payments(payments: DataFrame, txns: DataFrame, days: int = MATCH_DAYS) -> DataFrame:
    """Each payment made outside the bank with the ledger row that records it: (``payment_id``, ``transaction_id``, ``method``, ``days_apart``).

    The transaction code in a payment's link decides first, whatever its letter case. What is left matches by org, amount and the nearest date.
    Payments without a ledger row keep nulls.
    """
    code = F.lower(F.nullif(F.regexp_extract("link", "/txn/([^/?#]*)", 1), F.lit("")))
    wanted = payments.where((F.col("amount_cents") > 0) & ~F.coalesce("ignored", F.lit(False))).select(
        "id", F.col("paid_on").alias("date"), "event_id", F.col("amount_cents").alias("cents"), code.alias("code"))
    rows = main_ledger(txns).where("amount_cents < 0").select("id", "date", "event_id", (-F.col("amount_cents")).alias("cents"), F.lower("txn_code").alias("code"))
    by_code = match_nearest(wanted, rows, ["code"])
    free = [df.join(by_code.select(F.col(side).alias("id")), "id", "left_anti") for df, side in ((wanted, "left_id"), (rows, "right_id"))]
    by_amount = match_nearest(*free, ["event_id", "cents"], days)
    matched = by_code.withColumn("method", F.lit("code")).unionByName(by_amount.withColumn("method", F.lit("amount_and_date")))
    return wanted.join(matched, wanted["id"] == matched["left_id"], "left").select(
        F.col("id").alias("payment_id"), F.col("right_id").alias("transaction_id"), "method", "days_apart")


def match_reimbursements(txns: DataFrame, orgs: DataFrame, payouts: DataFrame, days: int = MATCH_DAYS, percent: int = DOMINANT_PERCENT) -> DataFrame:
    """Headquarters' wires with the payouts that repaid them: (``transaction_id``, ``payout_id``, ``method``, ``date``, ``cost_cents``).

    A payout of just the cost is 'exact'. A payout of all that the org spent on the day is 'dominant' if the cost makes up most of it. Exact matches come first.
    """
    offices = orgs.where("category = 'hq'").select(F.col("id").alias("event_id"))
    costs = txns.where("source_type = 'wire' AND amount_cents < 0").join(offices, "event_id", "left_semi").select("id", "date", "event_id", (-F.col("amount_cents")).alias("cents"))
    paid = payouts.where("amount_cents > 0").select("id", "date", F.col("amount_cents").alias("cents"))
    exact = match_nearest(costs, paid, ["cents"], days)
    totals = costs.groupBy("event_id", "date").agg(F.sum("cents").alias("total"))
    bulk = costs.join(totals, ["event_id", "date"]).where(F.col("cents") * 100 >= F.col("total") * percent).select("id", "date", F.col("total").alias("cents"))
    free = [df.join(exact.select(F.col(side).alias("id")), "id", "left_anti") for df, side in ((bulk, "left_id"), (paid, "right_id"))]
    dominant = match_nearest(*free, ["cents"], days)
    matched = exact.withColumn("method", F.lit("exact")).unionByName(dominant.withColumn("method", F.lit("dominant")))
    return matched.join(costs, matched["left_id"] == costs["id"]).select(
        F.col("id").alias("transaction_id"), F.col("right_id").alias("payout_id"), "method", "date", F.col("cents").alias("cost_cents"))


def shared_costs(txns: DataFrame, orgs: DataFrame, payouts: DataFrame) -> DataFrame:
    """Costs that headquarters bears for all programs, as positive cents: (``source_key``, ``kind``, ``org_id``, ``date``, ``vendor``, ``cost_cents``).

    Bounties, hosting and AI services come from the memos of headquarters' outflows. Reimbursed expenses are those that match a payout, and are described by its report.
    A ledger row that a payout repaid counts as that reimbursement only, so ``source_key`` is unique and each cent counts once.
    """
    offices = orgs.where("category = 'hq'").select(F.col("id").alias("event_id"))
    outflows = main_ledger(txns).where("amount_cents < 0").join(offices, "event_id", "left_semi")
    repaid = cut_lineage(match_reimbursements(txns, orgs, payouts), "reimbursements")
    named = classify_memo_vendors(outflows).where(F.col("category").isin(*SHARED_CATEGORIES)).select("id", "vendor", "category")
    charges = outflows.join(named, "id").join(repaid.select(F.col("transaction_id").alias("id")), "id", "left_anti").select(
        F.concat(F.lit("ledger:"), F.col("id")).alias("source_key"), F.col("category").alias("kind"), F.col("event_id").alias("org_id"), "date", "vendor", (-F.col("amount_cents")).alias("cost_cents"))
    reports = payouts.select(F.col("id").alias("payout_id"), F.coalesce(F.nullif(F.trim("payment_for"), F.lit("")), "recipient_name").alias("vendor"))
    expenses = repaid.join(reports, "payout_id").join(txns.select(F.col("id").alias("transaction_id"), F.col("event_id").alias("org_id")), "transaction_id").select(
        F.concat(F.lit("payout:"), F.col("payout_id")).alias("source_key"), F.lit("reimbursements").alias("kind"), "org_id", "date", "vendor", "cost_cents")
    return charges.unionByName(expenses)


def allocate_grants(txns: DataFrame, grants: DataFrame, fundings: DataFrame) -> DataFrame:
    """What is bought with card grants, spread over the months that funded them.

    Each purchase is split over its card's funding months in proportion to what they put in. Shares are whole cents: the largest remainders are
    rounded up, earlier months first, so they add up to the purchase. A 'remainder' row per card and month has what is left of the month's funding, less than
    nothing if it was overspent. So a card's rows always sum to its funding. A card that was never funded counts as funded with nothing in the month of its first purchase.

    Columns: ``subledger_id``, ``grant_id`` and ``org_id`` (null for cards without a grant), ``month``, ``kind`` ('purchase' or 'remainder'), ``transaction_id``, ``cents``.
    """
    month = F.trunc("date", "month").alias("month")
    bought = txns.where("subledger_id IS NOT NULL AND amount_cents != 0").select("id", "subledger_id", "date", (-F.col("amount_cents")).alias("cents"))
    funded = fundings.where("subledger_id IS NOT NULL").groupBy("subledger_id", month).agg(F.sum("amount_cents").alias("funded"))
    unfunded = bought.join(funded.select("subledger_id"), "subledger_id", "left_anti").groupBy("subledger_id").agg(F.trunc(F.min("date"), "month").alias("month"), F.lit(0).cast("long").alias("funded"))
    months = cut_lineage(funded.unionByName(unfunded), "funding-months")
    totals = months.groupBy("subledger_id").agg(F.sum("funded").alias("all_funded"))
    # Months without any money share nothing, unless there is no other.
    weight, whole = (F.when(F.col("all_funded") > 0, F.col(c)).otherwise(1).cast("decimal(19,0)") for c in ("funded", "all_funded"))
    parts = bought.join(months.join(totals, "subledger_id").select("subledger_id", "month", weight.alias("weight"), whole.alias("whole")), "subledger_id")
    size = F.abs("cents").cast("decimal(19,0)")
    parts = parts.withColumn("least", F.expr("CAST(abs(cents) AS decimal(19,0)) * weight div whole")).withColumn("rest", (size * F.col("weight")) % F.col("whole"))
    purchase = Window.partitionBy("id")
    over = F.abs("cents") - F.sum("least").over(purchase)
    rank = F.row_number().over(purchase.orderBy(F.desc("rest"), "month"))
    shares = parts.withColumn("share", (F.col("least") + F.when(rank <= over, 1).otherwise(0)) * F.signum("cents").cast("long")).where("share != 0")
    shares = cut_lineage(shares.select("subledger_id", "month", F.col("id").alias("transaction_id"), F.col("share").cast("long").alias("cents")), "shares")
    spent = shares.groupBy("subledger_id", "month").agg(F.sum("cents").alias("spent"))
    left = months.join(spent, ["subledger_id", "month"], "left").select("subledger_id", "month", F.lit(None).cast("long").alias("transaction_id"), (F.col("funded") - F.coalesce("spent", F.lit(0))).alias("cents"))
    owners = grants.where("subledger_id IS NOT NULL").groupBy("subledger_id").agg(F.min("id").alias("grant_id"), F.min_by("event_id", "id").alias("org_id"))
    rows = shares.withColumn("kind", F.lit("purchase")).unionByName(left.where("cents != 0").withColumn("kind", F.lit("remainder")))
    return rows.join(owners, "subledger_id", "left").select("subledger_id", "grant_id", "org_id", "month", "kind", "transaction_id", "cents")


# ---------------------------------------------------------------- jobs

def match_outside_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return match_outside_payments(read_table(spark, root, "outside_payments"), read_table(spark, root, "bank_transactions"))


def match_reimbursements_job(spark: SparkSession, root: str) -> DataFrame:
    return match_reimbursements(*(read_table(spark, root, t) for t in ("bank_transactions", "orgs", "reimbursement_payouts")))


def shared_costs_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_costs(*(read_table(spark, root, t) for t in ("bank_transactions", "orgs", "reimbursement_payouts")))


def allocate_grants_job(spark: SparkSession, root: str) -> DataFrame:
    return allocate_grants(*(read_table(spark, root, t) for t in ("bank_transactions", "card_grants", "grant_fundings")))
