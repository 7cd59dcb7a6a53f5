"""Ledger: bank orgs as a forest, settled transactions, pending charges and transfers.

Money is integer cents throughout. The org forest is walked level by level
with joins (one shuffle per level, lineage cut at every level), so no org
list ever passes through the driver. Balances combine settled rows, pending
outflows and fronted inflows that have not settled yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lineage import cut_lineage
from ..sources.tables import read_table

# Source types a ledger row may carry.
ACCEPTED_SOURCE_TYPES = ("card_charge", "ach_transfer", "check_deposit", "bank_fee",
                         "fiscal_fee", "wire", "book_transfer")

# A ledger code: 'TXN-' + three-digit type + '-' + numeric id.
TXN_CODE_PATTERN = r"^TXN-(\d{3})-(\d+)$"
TRANSFER_CODE_PREFIX = "TXN-500-"


def main_ledger(txns: DataFrame) -> DataFrame:
    """Rows on an org's main ledger (not on a card subledger)."""
    return txns.where(F.col("subledger_id").isNull())


# ---------------------------------------------------------------- per-row

def transaction_references(txns: DataFrame) -> DataFrame:
    """Type and numeric id of each 'TXN-ttt-n' code; both NULL when the code has another shape."""
    code = F.col("txn_code")
    ok = F.coalesce(code.rlike(TXN_CODE_PATTERN), F.lit(False))
    return txns.select("id", "txn_code",
                       F.when(ok, F.regexp_extract(code, TXN_CODE_PATTERN, 1)).alias("ref_type"),
                       F.when(ok, F.regexp_extract(code, TXN_CODE_PATTERN, 2).try_cast("bigint"))
                       .alias("ref_id"))


def internal_transfer_flags(txns: DataFrame) -> DataFrame:
    """Rows whose code is seen under two or more orgs are legs of an internal transfer.

    The distinct-org count is an aggregate per code joined back, so each code
    is one group however many legs it has. Rows without a code pass by the join.
    """
    coded = txns.where(F.col("txn_code").isNotNull()).select("id", "txn_code", "event_id")
    per_code = coded.groupBy("txn_code").agg(F.count_distinct("event_id").alias("org_count"))
    without = txns.where(F.col("txn_code").isNull()).select("txn_code", "id", F.lit(0).cast("bigint").alias("org_count"))
    return (coded.select("txn_code", "id").join(per_code, "txn_code").unionByName(without)
            .select("id", "txn_code",
                    F.coalesce("org_count", F.lit(0)).cast("bigint").alias("org_count"),
                    (F.coalesce("org_count", F.lit(0)) >= 2).alias("is_internal")))


def check_ledger_columns(txns: DataFrame, accepted=ACCEPTED_SOURCE_TYPES) -> DataFrame:
    """One row per (ledger row, failed rule); empty when every row passes."""
    rules = F.array(
        F.when(F.col("event_id").isNull(), F.lit("event_id_not_null")),
        F.when(F.col("txn_code").isNull(), F.lit("txn_code_not_null")),
        F.when(~F.coalesce(F.col("source_type").isin(*accepted), F.lit(False)),
               F.lit("source_type_accepted")))
    return (txns.select("id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")))


# ---------------------------------------------------------------- aggregates

def monthly_org_outflows(txns: DataFrame) -> DataFrame:
    """Main-ledger outflow (zero counts as outflow) and inflow per org and calendar month."""
    amt = F.col("amount_cents")
    return (main_ledger(txns).where(F.col("event_id").isNotNull())
            .groupBy("event_id", F.trunc("date", "month").alias("month"))
            .agg(F.coalesce(F.sum(F.when(amt <= 0, -amt)), F.lit(0)).cast("bigint").alias("outflow_cents"),
                 F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("bigint").alias("inflow_cents"),
                 F.count(F.lit(1)).alias("transactions")))


def transfer_endpoint_totals(disbursements: DataFrame, orgs: DataFrame) -> DataFrame:
    """Deposited transfers sent and received per org; a self-transfer counts on both sides.

    Each transfer becomes two endpoint rows (sender, receiver) that are summed
    per org in one aggregation, partial per task before the shuffle.
    """
    dep = disbursements.where(F.col("aasm_state") == "deposited")
    sides = dep.select(F.explode(F.array(
        F.struct(F.col("source_event_id").alias("org_id"), F.lit(True).alias("sent"), "amount"),
        F.struct(F.col("event_id").alias("org_id"), F.lit(False).alias("sent"), "amount"))).alias("e")
    ).select("e.*").where(F.col("org_id").isNotNull())
    totals = sides.groupBy("org_id").agg(
        F.coalesce(F.sum(F.when(F.col("sent"), F.col("amount"))), F.lit(0)).cast("bigint").alias("sent_cents"),
        F.count(F.when(F.col("sent"), 1)).alias("sent_count"),
        F.coalesce(F.sum(F.when(~F.col("sent"), F.col("amount"))), F.lit(0)).cast("bigint").alias("received_cents"),
        F.count(F.when(~F.col("sent"), 1)).alias("received_count"))
    return totals.join(orgs.select(F.col("id").alias("org_id")), "org_id", "left_semi")


def net_fronted(pending: DataFrame, txns: DataFrame) -> DataFrame:
    """Fronted incoming money per org that settled rows with the same code have not yet covered."""
    p = (pending.where(F.col("fronted") & (F.col("amount_cents") > 0) & F.col("declined_at").isNull())
         .groupBy("event_id", "txn_code").agg(F.sum("amount_cents").alias("_p")))
    s = (main_ledger(txns).where(F.col("event_id").isNotNull() & F.col("txn_code").isNotNull())
         .groupBy("event_id", "txn_code").agg(F.sum("amount_cents").alias("_s")))
    return (p.join(s, ["event_id", "txn_code"], "left")
            .groupBy("event_id")
            .agg(F.sum(F.greatest(F.col("_p") - F.coalesce("_s", F.lit(0)), F.lit(0)))
                 .cast("bigint").alias("fronted_incoming_cents")))


def account_balances(orgs: DataFrame, txns: DataFrame, pending: DataFrame) -> DataFrame:
    """Main-ledger balance per live org: settled + unsettled pending outflow + allowed fronted inflow."""
    settled = (main_ledger(txns).groupBy(F.col("event_id").alias("org_id"))
               .agg(F.sum("amount_cents").alias("settled_cents")))
    pend = (pending.where((F.col("amount_cents") < 0) & F.col("declined_at").isNull()
                          & F.col("settled_transaction_id").isNull())
            .groupBy(F.col("event_id").alias("org_id"))
            .agg(F.sum("amount_cents").alias("pending_out_cents")))
    fronted = net_fronted(pending, txns).withColumnRenamed("event_id", "org_id")
    live = orgs.where(F.col("deleted_at").isNull()).select(F.col("id").alias("org_id"), "slug",
                                                           "can_front_balance")
    z = F.lit(0).cast("bigint")
    out = (live.join(settled, "org_id", "left").join(pend, "org_id", "left").join(fronted, "org_id", "left")
           .select("org_id", "slug",
                   F.coalesce("settled_cents", z).cast("bigint").alias("settled_cents"),
                   F.coalesce("pending_out_cents", z).cast("bigint").alias("pending_out_cents"),
                   F.coalesce("fronted_incoming_cents", z).cast("bigint").alias("fronted_cents"),
                   F.coalesce("can_front_balance", F.lit(False)).alias("_can_front")))
    return out.withColumn("balance_cents", (F.col("settled_cents") + F.col("pending_out_cents")
                                            + F.when(F.col("_can_front"), F.col("fronted_cents"))
                                            .otherwise(z)).cast("bigint")).drop("_can_front")


def check_balance_bounds(orgs: DataFrame, txns: DataFrame, pending: DataFrame) -> DataFrame:
    """Live orgs whose balance is below zero; empty when the bound holds."""
    return (account_balances(orgs, txns, pending).where(F.col("balance_cents") < 0)
            .select("org_id", "balance_cents"))


def check_accounted_once(disbursements: DataFrame, txns: DataFrame) -> DataFrame:
    """Deposited transfers whose ledger legs ('TXN-500-<id>') are not exactly two."""
    legs = (txns.where(F.col("txn_code").startswith(TRANSFER_CODE_PREFIX))
            .select(F.col("txn_code").alias("_code")).groupBy("_code").agg(F.count(F.lit(1)).alias("legs")))
    dep = (disbursements.where(F.col("aasm_state") == "deposited")
           .select(F.col("id").alias("disbursement_id"),
                   F.concat(F.lit(TRANSFER_CODE_PREFIX), F.col("id").cast("string")).alias("_code")))
    return (dep.join(legs, "_code", "left")
            .select("disbursement_id", F.coalesce("legs", F.lit(0)).cast("bigint").alias("legs"))
            .where(F.col("legs") != 2))


# ---------------------------------------------------------------- the org forest

def org_tree_roots(orgs: DataFrame) -> DataFrame:
    """Each org under its nearest live program root, with its depth below that root.

    Roots are live orgs of category 'program'. Descent goes from parent to
    children one level per step and stops at deleted orgs and at other roots
    (they own their own subtree). A level is one join of the frontier against
    the child list; the frontier's lineage is cut each step so the plan stays
    flat however deep the forest is. The loop ends when a level is empty; an
    org is reached at most once because it has one parent, and a cycle can
    only pass a root, where descent stops.
    """
    spark = orgs.sparkSession
    nodes = orgs.select(F.col("id").alias("org_id"), "parent_id",
                        ((F.col("category") == "program") & F.col("deleted_at").isNull()).alias("_root"),
                        F.col("deleted_at").isNotNull().alias("_deleted"))
    children = (nodes.where(~F.col("_root") & ~F.col("_deleted") & F.col("parent_id").isNotNull())
                .select(F.col("parent_id").alias("_parent"), "org_id"))
    level = nodes.where("_root").select(F.col("org_id").alias("root_id"), "org_id",
                                        F.lit(0).alias("depth"))
    level = cut_lineage(level, "org_tree_level")
    levels = [level]
    while True:
        nxt = (level.select("root_id", F.col("org_id").alias("_parent"))
               .join(children, "_parent")
               .select("root_id", "org_id", F.lit(len(levels)).alias("depth")))
        nxt = cut_lineage(nxt, "org_tree_level")
        if nxt.isEmpty():
            break
        levels.append(nxt)
        level = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("root_id", "org_id", F.col("depth").cast("int").alias("depth"))


# Host of the bank whose organisation pages programs link to.
BANK_HOST = "bank.example.org"
ROUND_TRIP_SHARE_PCT = 99


def bank_slug(link, host: str = BANK_HOST) -> F.Column:
    """Organisation slug from a bank link: the first path segment after the host, or a bare slug."""
    c = F.col(link) if isinstance(link, str) else link
    host_re = host.replace(".", r"\.")
    seg = F.regexp_extract(c, rf"^(?:https://)?{host_re}/([^/?#]+)", 1)
    bare = ~c.contains("/") & c.rlike(r"^[a-z0-9-]+$")
    return F.when(seg != "", seg).when(bare, c)


def _live_org_by_slug(orgs: DataFrame) -> DataFrame:
    return (orgs.where(F.col("deleted_at").isNull() & F.col("slug").isNotNull())
            .groupBy("slug").agg(F.min("id").alias("org_id")))


def program_org_links(programs: DataFrame, orgs: DataFrame) -> DataFrame:
    """Per live org linked from programs: its slug and the sorted distinct program names."""
    linked = programs.select("program_name", bank_slug("bank_link").alias("slug")).where(F.col("slug").isNotNull())
    return (linked.join(_live_org_by_slug(orgs), "slug")
            .groupBy("org_id", "slug")
            .agg(F.array_sort(F.collect_set("program_name")).alias("programs"))
            .select("org_id", "slug", "programs", F.size("programs").cast("int").alias("program_count")))


def broken_program_links(programs: DataFrame, orgs: DataFrame) -> DataFrame:
    """Programs without a live org, with the reason: no link, unparsable link, org not found or deleted."""
    slugs = (orgs.where(F.col("slug").isNotNull()).groupBy("slug")
             .agg(F.max(F.col("deleted_at").isNull()).alias("_live")))
    p = programs.select("program_id", "program_name", "bank_link", bank_slug("bank_link").alias("linked_slug"))
    joined = p.join(slugs, p["linked_slug"] == slugs["slug"], "left")
    gap = (F.when(F.col("bank_link").isNull() | (F.length(F.trim("bank_link")) == 0), "no_link")
           .when(F.col("linked_slug").isNull(), "unparsable_link")
           .when(F.col("_live").isNull(), "org_not_found")
           .when(~F.col("_live"), "org_deleted"))
    return (joined.select("program_id", "program_name", "bank_link", "linked_slug", gap.alias("gap_type"))
            .where(F.col("gap_type").isNotNull()))


def round_trip_partners(orgs: DataFrame, disbursements: DataFrame, trees: DataFrame,
                        share_pct: int = ROUND_TRIP_SHARE_PCT) -> DataFrame:
    """Outside orgs that sent back at least ``share_pct``% of what a program tree sent them.

    Each deposited transfer is attributed to the tree of its sender (outflow)
    and of its receiver (inflow) through equi-joins on the tree membership;
    a transfer inside one tree is dropped by an anti join on (root, org).
    """
    member = trees.select("root_id", "org_id")
    dep = (disbursements.where((F.col("aasm_state") == "deposited")
                               & (F.col("source_event_id") != F.col("event_id")))
           .select(F.col("source_event_id").alias("src"), F.col("event_id").alias("dst"), "amount"))
    outflow = (dep.join(member.withColumnRenamed("org_id", "src"), "src")
               .join(member.withColumnRenamed("org_id", "dst"), ["root_id", "dst"], "left_anti")
               .groupBy("root_id", F.col("dst").alias("partner_id")).agg(F.sum("amount").alias("out_cents")))
    inflow = (dep.join(member.withColumnRenamed("org_id", "dst"), "dst")
              .join(member.withColumnRenamed("org_id", "src"), ["root_id", "src"], "left_anti")
              .groupBy("root_id", F.col("src").alias("partner_id")).agg(F.sum("amount").alias("in_cents")))
    partners = orgs.select(F.col("id").alias("partner_id"), F.col("slug").alias("partner_slug"))
    both = (outflow.join(inflow, ["root_id", "partner_id"], "left")
            .withColumn("in_cents", F.coalesce("in_cents", F.lit(0)))
            .join(partners, "partner_id"))
    return (both.where((F.col("out_cents") > 0) & (F.col("in_cents") * 100 >= F.col("out_cents") * share_pct))
            .select("root_id", "partner_id", "partner_slug", F.col("out_cents").cast("bigint").alias("out_cents"),
                    F.col("in_cents").cast("bigint").alias("in_cents")))


def withhold_private_orgs(orgs: DataFrame, txns: DataFrame) -> DataFrame:
    """Public orgs keep their transactions; each private org shows one row with its count and total."""
    rows = (txns.where(F.col("event_id").isNotNull())
            .join(orgs.select(F.col("id").alias("event_id"), "is_public"), "event_id")
            .select(F.col("event_id").alias("org_id"), "id", "amount_cents", "memo",
                    F.coalesce("is_public", F.lit(False)).alias("_public")))
    detail = rows.where("_public").select("org_id", F.lit("detail").alias("kind"), F.col("id").alias("transaction_id"),
                                          "amount_cents", "memo", F.lit(1).cast("bigint").alias("rows"))
    withheld = (rows.where(~F.col("_public")).groupBy("org_id")
                .agg(F.sum("amount_cents").alias("amount_cents"), F.count(F.lit(1)).alias("rows"))
                .select("org_id", F.lit("withheld").alias("kind"), F.lit(None).cast("bigint").alias("transaction_id"),
                        F.col("amount_cents").cast("bigint").alias("amount_cents"),
                        F.lit(None).cast("string").alias("memo"), F.col("rows").cast("bigint").alias("rows")))
    return detail.unionByName(withheld)


# Memo rules, first match wins: (case-insensitive pattern, vendor, spend category).
MEMO_VENDOR_RULES = (
    (r"CLOUDHOST", "CloudHost", "servers"),
    (r"AI-LAB", "AI-Lab", "ai"),
    (r"BOUNTY PAYOUT", "Bounty payouts", "bounties"),
    (r"PRINTSHOP", "PrintShop", "printing"),
    (r"POSTAL LABEL", "Postal service", "shipping"),
    (r"PIZZA|GROCERY", "Food vendors", "food"),
    (r"^\s*FEE\b", "Bank", "fees"),
    (r"^\s*TRANSFER:", None, "transfers"),
)
DEFAULT_CATEGORY = "other"


def classify_by_rules(text: F.Column, rules, default_category: str = DEFAULT_CATEGORY) -> tuple[F.Column, F.Column]:
    """(label, category) of the first rule whose pattern matches ``text`` case-insensitively.

    The rules become one CASE expression, evaluated inside generated code.
    """
    label, category = F.lit(None).cast("string"), F.lit(default_category)
    for pattern, name, cat in reversed(rules):
        hit = F.coalesce(text.rlike("(?i)" + pattern), F.lit(False))
        label = F.when(hit, F.lit(name).cast("string")).otherwise(label)
        category = F.when(hit, F.lit(cat)).otherwise(category)
    return label, category


def classify_memo_vendors(txns: DataFrame, rules=MEMO_VENDOR_RULES) -> DataFrame:
    text = F.concat_ws(" ", "memo", "friendly_memo", "custom_memo")
    vendor, category = classify_by_rules(text, rules)
    return txns.select("id", "memo", vendor.alias("vendor"), category.alias("category"))


# ---------------------------------------------------------------- per code and per neighbour

def transaction_details(txns: DataFrame, pending: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Exactly one row per transaction code: its legs, pending history, settlement lag, merchant, card and recipient.

    Each side is aggregated to one row per code before any join, so no join
    fans out however many mirror rows a code has. Codes seen only as pending
    charges (declined or not yet settled) keep a row with no settled date.
    The settlement lag is the settled day less the first pending day, NULL
    when either is unknown or the lag is negative. Card codes carry the memo
    of their first leg as merchant text and the card subledger; transfer
    codes ('TXN-500-<id>') carry the transfer's sender, recipient, memo and
    state.
    """
    settled = (txns.where(F.col("txn_code").isNotNull())
               .groupBy("txn_code")
               .agg(F.count(F.lit(1)).alias("leg_count"),
                    F.count_distinct("event_id").alias("org_count"),
                    F.sum("amount_cents").alias("net_cents"),
                    F.sum(F.when(F.col("amount_cents") < 0, -F.col("amount_cents")).otherwise(0))
                    .alias("outflow_cents"),
                    F.min("date").alias("settled_date"),
                    F.min_by("memo", "id").alias("_first_memo"),
                    F.min_by("source_type", "id").alias("source_type"),
                    F.max("subledger_id").alias("card_subledger_id")))
    held = (pending.where(F.col("txn_code").isNotNull())
            .groupBy("txn_code")
            .agg(F.count(F.lit(1)).alias("pending_count"),
                 F.count("declined_at").alias("declined_count"),
                 F.max(F.coalesce("fronted", F.lit(False))).alias("fronted"),
                 F.min(F.to_date("created_at")).alias("spent_date")))
    code = F.col("txn_code")
    ok = F.coalesce(code.rlike(TXN_CODE_PATTERN), F.lit(False))
    joined = (settled.join(held, "txn_code", "full")
              .withColumn("ref_type", F.when(ok, F.regexp_extract(code, TXN_CODE_PATTERN, 1)))
              .withColumn("ref_id", F.when(ok, F.regexp_extract(code, TXN_CODE_PATTERN, 2).try_cast("bigint"))))
    transfers = disbursements.select(F.col("id").alias("_transfer_id"),
                                     F.col("source_event_id").alias("sender_org_id"),
                                     F.col("event_id").alias("recipient_org_id"),
                                     F.col("name").alias("transfer_memo"),
                                     F.col("aasm_state").alias("transfer_state"))
    is_transfer = F.col("ref_type") == "500"
    out = joined.join(transfers, is_transfer & (F.col("ref_id") == F.col("_transfer_id")), "left")
    lag = F.datediff("settled_date", "spent_date")
    is_card = F.col("ref_type") == "100"
    return out.select(
        "txn_code", "ref_type", "ref_id", "source_type",
        F.coalesce("leg_count", F.lit(0)).cast("bigint").alias("leg_count"),
        F.coalesce("org_count", F.lit(0)).cast("bigint").alias("org_count"),
        F.col("net_cents").cast("bigint").alias("net_cents"),
        F.col("outflow_cents").cast("bigint").alias("outflow_cents"),
        "settled_date", "spent_date",
        F.when(lag >= 0, lag).cast("int").alias("settled_after_days"),
        F.coalesce("pending_count", F.lit(0)).cast("bigint").alias("pending_count"),
        F.coalesce("declined_count", F.lit(0)).cast("bigint").alias("declined_count"),
        F.coalesce("fronted", F.lit(False)).alias("fronted"),
        F.when(is_card, F.trim("_first_memo")).alias("merchant"),
        F.when(is_card, F.col("card_subledger_id")).alias("card_subledger_id"),
        "sender_org_id", "recipient_org_id", "transfer_memo", "transfer_state")


HQ_CATEGORY = "hq"


def unclaimed_neighbours(orgs: DataFrame, txns: DataFrame, disbursements: DataFrame,
                         trees: DataFrame) -> DataFrame:
    """Live headquarters orgs outside every program tree that look linked to one; one row per reason.

    Reasons: 'parent_of_mapped_root' (a program root is its child),
    'funded_by_mapped_program' (trees sent it at least as much as it sent
    them, over deposited transfers) and 'funds_mapped_program' (it sent
    more). Name or slug likeness is never a reason. Money is counted both
    ways, with the roots involved and the org's gross main-ledger outflow.
    Transfers are matched to trees by equi-joins on membership and every
    total is aggregated per org before it meets the org list.
    """
    member = trees.select("root_id", "org_id")
    in_tree = member.select("org_id").distinct()
    unmatched = (orgs.where(F.col("deleted_at").isNull() & (F.col("category") == HQ_CATEGORY))
                 .select(F.col("id").alias("org_id"), F.col("slug").alias("org_slug"),
                         F.col("name").alias("org_name"), "parent_id")
                 .join(in_tree, "org_id", "left_anti"))
    roots = member.where(F.col("root_id") == F.col("org_id")).select("root_id")
    parents = (orgs.select(F.col("id").alias("root_id"), F.col("parent_id").alias("org_id"))
               .join(roots, "root_id")
               .groupBy("org_id")
               .agg(F.array_sort(F.collect_set("root_id")).alias("related_root_ids"))
               .select("org_id", F.lit("parent_of_mapped_root").alias("reason"), "related_root_ids",
                       F.lit(0).cast("bigint").alias("from_programs_cents"),
                       F.lit(0).cast("bigint").alias("to_programs_cents")))
    dep = (disbursements.where((F.col("aasm_state") == "deposited")
                               & (F.col("source_event_id") != F.col("event_id")))
           .select(F.col("source_event_id").alias("src"), F.col("event_id").alias("dst"), "amount"))
    sent_out = (dep.join(member.withColumnRenamed("org_id", "src"), "src")
                .join(in_tree.withColumnRenamed("org_id", "dst"), "dst", "left_anti")
                .select(F.col("dst").alias("org_id"), "root_id",
                        F.col("amount").alias("_from"), F.lit(0).cast("bigint").alias("_to")))
    sent_in = (dep.join(member.withColumnRenamed("org_id", "dst"), "dst")
               .join(in_tree.withColumnRenamed("org_id", "src"), "src", "left_anti")
               .select(F.col("src").alias("org_id"), "root_id",
                       F.lit(0).cast("bigint").alias("_from"), F.col("amount").alias("_to")))
    flows = (sent_out.unionByName(sent_in).groupBy("org_id")
             .agg(F.array_sort(F.collect_set("root_id")).alias("related_root_ids"),
                  F.sum("_from").cast("bigint").alias("from_programs_cents"),
                  F.sum("_to").cast("bigint").alias("to_programs_cents"))
             .where((F.col("from_programs_cents") > 0) | (F.col("to_programs_cents") > 0))
             .select("org_id",
                     F.when(F.col("from_programs_cents") >= F.col("to_programs_cents"), "funded_by_mapped_program")
                     .otherwise("funds_mapped_program").alias("reason"),
                     "related_root_ids", "from_programs_cents", "to_programs_cents"))
    gross = (main_ledger(txns).where(F.col("amount_cents") < 0)
             .groupBy(F.col("event_id").alias("org_id"))
             .agg(F.sum(-F.col("amount_cents")).cast("bigint").alias("gross_outflow_cents")))
    return (parents.unionByName(flows).join(unmatched, "org_id")
            .join(gross, "org_id", "left")
            .join(in_tree.select(F.col("org_id").alias("parent_id"), F.lit(True).alias("parent_is_mapped")),
                  "parent_id", "left")
            .select("org_id", "org_slug", "org_name", "reason", "related_root_ids", "parent_id",
                    F.coalesce("parent_is_mapped", F.lit(False)).alias("parent_is_mapped"),
                    "from_programs_cents", "to_programs_cents",
                    F.coalesce("gross_outflow_cents", F.lit(0)).cast("bigint").alias("gross_outflow_cents")))


# ---------------------------------------------------------------- monthly finances

FEE_SOURCE_TYPE = "fiscal_fee"


def monthly_finances(txns: DataFrame, gifts: DataFrame, year: int | None = None) -> DataFrame:
    """Monthly revenue by source, expenses and net, in cents, with pledged gifts shown but not counted.

    Revenue sources: fees ('fiscal_fee' rows), received gifts from the gift
    list, and every other main-ledger inflow. Expenses are every other
    main-ledger outflow. Transfer legs ('TXN-500-...') move money between
    orgs and are neither. A ledger row whose code a received gift carries is
    counted once, as that gift. Gifts not yet received count under the month they
    were pledged as ``revenue_awaiting_receipt`` and never reach the net; a
    month holding only pledges keeps its row. ``gifts`` has ``txn_code``
    (nullable), ``amount_cents``, ``received_on`` and ``pledged_on`` dates.
    Both sides are reduced to one row per month before the full outer join.
    """
    def month(c):
        return F.trunc(c, "month")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    gift_codes = gifts.where(F.col("txn_code").isNotNull() & F.col("received_on").isNotNull()).select("txn_code").distinct()
    ledger = (main_ledger(txns)
              .where(F.col("date").isNotNull()
                     & ~F.coalesce(F.col("txn_code").startswith(TRANSFER_CODE_PREFIX), F.lit(False)))
              .join(gift_codes, "txn_code", "left_anti"))
    is_fee = F.coalesce(F.col("source_type") == FEE_SOURCE_TYPE, F.lit(False))
    amount = F.col("amount_cents")
    per_ledger = (ledger.groupBy(month("date").alias("month"))
                  .agg(F.sum(F.when(is_fee, amount)).alias("revenue_fees"),
                       F.sum(F.when(~is_fee & (amount > 0), amount)).alias("revenue_other"),
                       F.sum(F.when(~is_fee & (amount < 0), -amount)).alias("expenses_total")))
    received = (gifts.where(F.col("received_on").isNotNull())
                .groupBy(month("received_on").alias("month"))
                .agg(F.sum("amount_cents").alias("revenue_gifts")))
    pledged = (gifts.where(F.col("received_on").isNull() & F.col("pledged_on").isNotNull())
               .groupBy(month("pledged_on").alias("month"))
               .agg(F.sum("amount_cents").alias("revenue_awaiting_receipt")))
    out = per_ledger.join(received, "month", "full").join(pledged, "month", "full")
    if year is not None:
        out = out.where(F.year("month") == year)
    revenue = z("revenue_fees") + z("revenue_gifts") + z("revenue_other")
    return out.select("month", z("revenue_fees").alias("revenue_fees"), z("revenue_gifts").alias("revenue_gifts"),
                      z("revenue_other").alias("revenue_other"), revenue.alias("revenue_total"),
                      z("revenue_awaiting_receipt").alias("revenue_awaiting_receipt"),
                      z("expenses_total").alias("expenses_total"),
                      (revenue - z("expenses_total")).alias("net_cents"))


# ---------------------------------------------------------------- jobs over a folder of raw tables

def transaction_references_job(spark: SparkSession, root: str) -> DataFrame:
    return transaction_references(read_table(spark, root, "bank_transactions"))


def internal_transfer_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return internal_transfer_flags(read_table(spark, root, "bank_transactions"))


def check_ledger_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return check_ledger_columns(read_table(spark, root, "bank_transactions"))


def monthly_org_outflows_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_org_outflows(read_table(spark, root, "bank_transactions"))


def transfer_endpoint_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return transfer_endpoint_totals(read_table(spark, root, "disbursements"), read_table(spark, root, "orgs"))


def net_fronted_job(spark: SparkSession, root: str) -> DataFrame:
    return net_fronted(read_table(spark, root, "pending_charges"), read_table(spark, root, "bank_transactions"))


def account_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return account_balances(read_table(spark, root, "orgs"), read_table(spark, root, "bank_transactions"),
                            read_table(spark, root, "pending_charges"))


def check_balance_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return check_balance_bounds(read_table(spark, root, "orgs"), read_table(spark, root, "bank_transactions"),
                                read_table(spark, root, "pending_charges"))


def check_accounted_once_job(spark: SparkSession, root: str) -> DataFrame:
    return check_accounted_once(read_table(spark, root, "disbursements"),
                                read_table(spark, root, "bank_transactions"))


def org_tree_roots_job(spark: SparkSession, root: str) -> DataFrame:
    return org_tree_roots(read_table(spark, root, "orgs"))


def program_org_links_job(spark: SparkSession, root: str) -> DataFrame:
    return program_org_links(read_table(spark, root, "programs"), read_table(spark, root, "orgs"))


def broken_program_links_job(spark: SparkSession, root: str) -> DataFrame:
    return broken_program_links(read_table(spark, root, "programs"), read_table(spark, root, "orgs"))


def round_trip_partners_job(spark: SparkSession, root: str) -> DataFrame:
    orgs = read_table(spark, root, "orgs")
    return round_trip_partners(orgs, read_table(spark, root, "disbursements"), org_tree_roots(orgs))


def withhold_private_orgs_job(spark: SparkSession, root: str) -> DataFrame:
    return withhold_private_orgs(read_table(spark, root, "orgs"), read_table(spark, root, "bank_transactions"))


def classify_memo_vendors_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_memo_vendors(read_table(spark, root, "bank_transactions"))


def transaction_details_job(spark: SparkSession, root: str) -> DataFrame:
    return transaction_details(read_table(spark, root, "bank_transactions"),
                               read_table(spark, root, "pending_charges"),
                               read_table(spark, root, "disbursements"))


def unclaimed_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    orgs = read_table(spark, root, "orgs")
    return unclaimed_neighbours(orgs, read_table(spark, root, "bank_transactions"),
                                read_table(spark, root, "disbursements"), org_tree_roots(orgs))


def monthly_finances_job(spark: SparkSession, root: str, gifts: DataFrame, year: int | None = None) -> DataFrame:
    return monthly_finances(read_table(spark, root, "bank_transactions"), gifts, year)
