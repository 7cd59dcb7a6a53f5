"""Contacts: clean, type, key and reshape the mailing-list export.

The export is loosely typed text. These jobs derive stable keys (person
email, postal-address hash), privacy-safe fields (fuzzed coordinates,
scrubbed notes), typed views (birthdays, ages, dated events), list
memberships and sign-up attribution, and profile its columns to choose
types. Every job is one scan of the export plus, where needed, an
equi-join; column profiling is a single aggregation over all columns.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions import time as TM
from ..operators.patterns import containing
from ..session import new_run_dir
from ..sources.sinks import replace_table
from ..sources.tables import read_table

# Salt mixed into the location fuzz so that offsets cannot be recomputed from emails alone.
FUZZ_SALT = "salt-2026"
# Mean Earth radius in miles.
EARTH_RADIUS_MILES = 3958.7613

# Columns that may leave the export in the mirror copy; address, coordinates,
# birthday, age, hash and notes stay out.
MIRROR_COLUMNS = ("email", "first_name", "last_name", "user_group", "subscribed", "user_id",
                  "created_at", "updated_at", "signed_up_at", "list_newsletter", "list_events",
                  "list_hardware", "source")

LIST_FLAG_COLUMNS = ("list_newsletter", "list_events", "list_hardware")

EVENT_COLUMNS = ("signed_up_at", "summer_ship_approved_at", "workshop_attended_at",
                 "hardware_grant_approved_at", "last_email_opened_at")

AS_OF = "2026-09-01"


# -------------------------------------------------------------- keys


def address_key(email: Column, line1: Column, line2: Column, city: Column, state: Column,
                zip_code: Column, country: Column) -> Column:
    """Lower-case hex SHA-256 of the postal address text; NULL without email, line 1 or city.

    Text is 'line1\\nline2\\ncity, state zip\\ncountry' with NULL parts as ''
    and only the whole string stripped of surrounding whitespace.
    """
    def part(c):
        return F.coalesce(c, F.lit(""))
    text = F.concat(part(line1), F.lit("\n"), part(line2), F.lit("\n"), part(city), F.lit(", "),
                    part(state), F.lit(" "), part(zip_code), F.lit("\n"), part(country))
    stripped = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    missing = F.lit(False)
    for c in (email, line1, city):
        missing = missing | c.isNull() | (c == "")
    return F.when(~missing & (stripped != ""), F.sha2(stripped, 256))


def with_address_key(contacts: DataFrame) -> DataFrame:
    c = F.col
    return contacts.withColumn("address_key", address_key(
        c("email"), c("address_line1"), c("address_line2"), c("address_city"), c("address_state"),
        c("address_zip"), c("address_country")))


def address_keys(contacts: DataFrame) -> DataFrame:
    return with_address_key(contacts).select("email", "address_key")


def changed_addresses(contacts: DataFrame) -> DataFrame:
    """Contacts whose address key differs (case-insensitively) from the stored hash, or has none stored."""
    keyed = with_address_key(contacts)
    moved = F.col("address_hash").isNull() | (F.lower("address_hash") != F.col("address_key"))
    return keyed.where(F.col("address_key").isNotNull() & moved).select("email", "address_key", "address_hash")


# --------------------------------------------------------- privacy


def _unit_from_hash(text: Column) -> Column:
    """A number in [0, 1] from the first 32 bits of the MD5 of ``text``."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967295.0)


def fuzz_point(lat: Column, lon: Column, key: Column, salt: str = FUZZ_SALT,
               max_miles: float = 1.0) -> tuple[Column, Column]:
    """Move a point up to ``max_miles`` along a bearing, both drawn from a salted hash of ``key``.

    Distance is sqrt(v) * max_miles so points spread evenly over the disc.
    Invalid or out-of-range points give NULL.
    """
    e = F.lower(T.trim_spaces(key))
    u = _unit_from_hash(F.concat(F.lit(salt + ":"), e, F.lit(":bearing")))
    v = _unit_from_hash(F.concat(F.lit(salt + ":"), e, F.lit(":distance")))
    la, lo = lat.try_cast("double"), lon.try_cast("double")
    ok = la.between(-90, 90) & lo.between(-180, 180)
    bearing = F.lit(2 * math.pi) * u
    delta = F.sqrt(v) * F.lit(max_miles) / F.lit(EARTH_RADIUS_MILES)
    phi1, lam1 = F.radians(la), F.radians(lo)
    phi2 = F.asin(F.sin(phi1) * F.cos(delta) + F.cos(phi1) * F.sin(delta) * F.cos(bearing))
    lam2 = lam1 + F.atan2(F.sin(bearing) * F.sin(delta) * F.cos(phi1),
                          F.cos(delta) - F.sin(phi1) * F.sin(phi2))
    new_lat = F.degrees(phi2)
    new_lon = F.pmod(F.degrees(lam2) + F.lit(540.0), F.lit(360.0)) - F.lit(180.0)
    return F.when(ok, new_lat), F.when(ok, new_lon)


def fuzz_locations(contacts: DataFrame, salt: str = FUZZ_SALT) -> DataFrame:
    lat, lon = fuzz_point(F.col("latitude"), F.col("longitude"), F.col("email"), salt)
    return contacts.select("email", lat.alias("fuzzed_latitude"), lon.alias("fuzzed_longitude"))


def scrub_contact_notes(contacts: DataFrame) -> DataFrame:
    return contacts.select("email", T.scrub_controls("notes").alias("notes_clean"))


def mirror_contacts(contacts: DataFrame, path: str, columns: Sequence[str] = MIRROR_COLUMNS) -> str:
    """Replace the mirror at ``path`` with the allowed columns of every export row, values unchanged."""
    return replace_table(contacts.select(*columns), path)


# ------------------------------------------------------------- dates


def parse_birthdays(contacts: DataFrame) -> DataFrame:
    return contacts.select("email", "birthday", TM.parse_loose_date("birthday").alias("birthday_date"))


def age_updates(contacts: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Contacts whose stored age is missing, not an integer, or not their completed age on ``as_of``."""
    head = F.substring("birthday", 1, 10)
    born = F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.to_date(F.try_make_timestamp(F.substring(head, 1, 4).cast("int"),
                                                 F.substring(head, 6, 2).cast("int"),
                                                 F.substring(head, 9, 2).cast("int"),
                                                 F.lit(0), F.lit(0), F.lit(0))))
    stored = F.when(F.trim("age").rlike(r"^[+-]?\d{1,9}$"), F.trim("age").cast("int"))
    age = TM.completed_years(born, F.to_date(F.lit(as_of)))
    return (contacts.select("email", F.col("age").alias("stored_age"), age.alias("age"), stored.alias("_s"))
            .where(F.col("age").isNotNull() & (F.col("_s").isNull() | (F.col("_s") != F.col("age"))))
            .drop("_s"))


_EVENT_TEXT = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z)?$"


def event_name(column: str) -> str:
    """'summer_ship_approved_at' -> 'summerShipApproved'."""
    words = column[:-len("_at")].split("_") if column.endswith("_at") else column.split("_")
    return words[0].lower() + "".join(w[:1].upper() + w[1:].lower() for w in words[1:])


def contact_events(contacts: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """One row per contact and dated column value, named after the column; case variants collapse."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(event_name(c)).alias("event"),
                 F.lit("ship" if c.endswith("_approved_at") else "event").alias("event_type"),
                 F.col(c).alias("raw"))
        for c in columns]))
    rows = contacts.select(T.normalize_email("email").alias("email"), stacked.alias("e"))
    parsed = F.when(F.col("e.raw").rlike(_EVENT_TEXT), TM.parse_iso_temporal(F.col("e.raw")))
    return (rows.select("email", "e.event", "e.event_type", parsed.alias("event_at"))
            .where(F.col("email").isNotNull() & (F.trim("email") != "") & F.col("event_at").isNotNull())
            .dropDuplicates(["email", "event", "event_at"]))


def contact_timeline(contacts: DataFrame) -> DataFrame:
    """Per subscribed contact with events: first event date, that day's events, newest-first history."""
    events = contact_events(contacts)
    subscribed = (contacts.where(F.lower(F.trim("subscribed")) == "true")
                  .select(T.normalize_email("email").alias("email")).distinct())
    per = (events.join(subscribed, "email", "left_semi")
           .groupBy("email")
           .agg(F.min("event_at").alias("_first"),
                F.collect_list(F.struct(F.to_date("event_at").alias("d"), F.col("event"))).alias("_days"),
                F.sort_array(F.collect_list(F.struct((-F.unix_micros("event_at")).alias("k"),
                                                     F.col("event")))).alias("_hist")))
    first_date = F.to_date("_first")
    on_first = F.array_sort(F.array_distinct(F.transform(
        F.filter("_days", lambda s: s["d"] == first_date), lambda s: s["event"])))
    return per.select("email", first_date.alias("first_event_date"),
                      F.array_join(on_first, ", ").alias("first_day_events"),
                      F.array_join(F.transform("_hist", lambda s: s["event"]), ", ").alias("history"))


# ------------------------------------------------------- memberships


def list_memberships(contacts: DataFrame, flags: Sequence[str] = LIST_FLAG_COLUMNS) -> DataFrame:
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c[len("list_"):]).alias("list_id"), (F.lower(F.trim(c)) == "true").alias("on"))
        for c in flags]))
    rows = contacts.select(T.normalize_email("email").alias("email"), stacked.alias("f"))
    return (rows.where(F.col("f.on") & F.col("email").isNotNull() & (F.trim("email") != ""))
            .select("email", "f.list_id").distinct())


def signup_key(name: Column, override: Column) -> Column:
    """The override when non-blank, else the lowerCamelCase program name."""
    return F.when(F.length(F.trim(override)) > 0, override).otherwise(T.lower_camel(name))


def referral_keys(name: Column, override: Column) -> Column:
    """Sorted distinct referral keys: the lower-cased override, the alphanumeric name, its acronym (3+ letters)."""
    words = F.filter(F.split(name, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    acronym = F.lower(F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), ""))
    candidates = F.array(F.when(F.length(F.trim(override)) > 0, F.lower(override)),
                         F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", "")),
                         F.when(F.length(acronym) >= 3, acronym))
    return F.array_sort(F.array_distinct(F.filter(candidates, lambda k: k.isNotNull() & (k != ""))))


def program_name_keys(programs: DataFrame) -> DataFrame:
    return programs.select("program_id",
                           signup_key(F.col("program_name"), F.col("signup_key_override")).alias("signup_key"),
                           referral_keys(F.col("program_name"), F.col("referral_override")).alias("referral_keys"))


def signup_counts(programs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per program, contacts whose source starts with the program's sign-up key (case-sensitive).

    The prefix test is an equi-join: each contact contributes its source's
    prefixes of exactly the key lengths in use, so no pair of program and
    contact is ever formed without a match.
    """
    keys = programs.select("program_id", "program_name",
                           signup_key(F.col("program_name"), F.col("signup_key_override")).alias("signup_key"))
    lengths = keys.select(F.length("signup_key").alias("n")).where(F.col("n") > 0).distinct()
    prefixed = (contacts.select("source", T.normalize_email("email").alias("person"))
                .where(F.col("source").isNotNull())
                .join(F.broadcast(lengths), F.length("source") >= F.col("n"))
                .select(F.substring("source", 1, F.col("n")).alias("signup_key"), "person"))
    counts = (prefixed.groupBy("signup_key")
              .agg(F.count(F.lit(1)).alias("contacts"), F.count_distinct("person").alias("distinct_emails")))
    return (keys.join(counts, "signup_key", "left")
            .select("program_id", "program_name", "signup_key",
                    F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"),
                    F.coalesce("distinct_emails", F.lit(0)).cast("bigint").alias("distinct_emails")))


def referral_mentions(programs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per program and referral key, contacts and distinct people whose sign-up source holds the key anywhere, in any case.

    Keys are compared with distinct sources only, of which there are far fewer than contacts.
    """
    keys = program_name_keys(programs).select("program_id", F.explode("referral_keys").alias("referral_key"))
    people = contacts.where(F.col("source").isNotNull()).select(F.lower("source").alias("source"), T.normalize_email("email").alias("person"))
    mentioned = containing(people.select("source").distinct(), "source", keys, "referral_key")
    counts = (people.join(mentioned, "source").groupBy("referral_key")
              .agg(F.count(F.lit(1)).alias("contacts"), F.count_distinct("person").alias("distinct_emails")))
    return (keys.join(counts, "referral_key", "left").fillna(0, ["contacts", "distinct_emails"])
            .select("program_id", "referral_key", "contacts", "distinct_emails"))


def _people(df: DataFrame, column: str) -> DataFrame:
    e = T.normalize_email(column)
    return df.select(e.alias("email")).where(F.col("email").isNotNull() & (F.trim("email") != "")).distinct()


def compare_contact_keys(contacts: DataFrame, email_addresses: DataFrame) -> DataFrame:
    listed = _people(contacts, "email").withColumn("l", F.lit(True))
    accounts = _people(email_addresses, "email").withColumn("a", F.lit(True))
    side = (F.when(F.col("l") & F.col("a"), "both").when(F.col("l"), "list_only").otherwise("accounts_only"))
    return (listed.join(accounts, "email", "full_outer")
            .select("email", side.alias("side")))


def identity_coverage(email_addresses: DataFrame, sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Share of each email-keyed source's people that have an editor account, and shared account emails."""
    accounts = email_addresses.select(T.normalize_email("email").alias("email"), "user_id").where(
        F.col("email").isNotNull() & (F.trim("email") != ""))
    known = accounts.select("email").distinct().withColumn("m", F.lit(1))
    parts = []
    for name, (df, col) in sources.items():
        people = _people(df, col).join(known, "email", "left")
        parts.append(people.agg(F.count(F.lit(1)).alias("people"), F.count("m").alias("matched"))
                     .select(F.lit("coverage").alias("kind"), F.lit(name).alias("source"),
                             F.lit(None).cast("string").alias("email"), "people", "matched",
                             F.when(F.col("people") > 0, F.col("matched") / F.col("people")).alias("share")))
    shared = (accounts.groupBy("email").agg(F.count_distinct("user_id").alias("people"))
              .where(F.col("people") >= 2)
              .select(F.lit("shared_email").alias("kind"), F.lit(None).cast("string").alias("source"), "email",
                      "people", F.lit(None).cast("bigint").alias("matched"),
                      F.lit(None).cast("double").alias("share")))
    out = shared
    for p in parts:
        out = out.unionByName(p)
    return out.select("kind", "source", "email", F.col("people").cast("bigint").alias("people"),
                      F.col("matched").cast("bigint").alias("matched"), F.col("share").cast("double").alias("share"))


# ----------------------------------------------------------- event log


def unified_events(contacts: DataFrame, email_addresses: DataFrame, claims: DataFrame) -> DataFrame:
    """One dated event log per person (normalised email) across the identity sources.

    Sources: each dated column of the mailing-list export, editor accounts
    (their creation) and program claims (their start, per claim system and
    program). Every event carries its source and the person's mailing-list
    subscription (true when any of their export rows is subscribed, false
    when listed but never subscribed, NULL when not on the list). Identical
    (email, source, event, event_at) rows collapse to one.
    """
    listed = contact_events(contacts).select("email", F.lit("mailing_list").alias("source"), "event", "event_at")
    accounts = email_addresses.select(T.normalize_email("email").alias("email"),
                                      F.lit("editor_accounts").alias("source"),
                                      F.lit("accountCreated").alias("event"), F.col("created_at").alias("event_at"))
    claimed = claims.select(T.normalize_email("user_email").alias("email"),
                            F.concat(F.lit("claims:"), F.coalesce("source_system", F.lit("unknown"))).alias("source"),
                            F.concat(F.lit("claimed:"), F.col("program_name")).alias("event"),
                            F.col("claim_start_ts").alias("event_at"))
    events = (listed.unionByName(accounts).unionByName(claimed)
              .where(F.col("email").isNotNull() & (F.trim("email") != "") & F.col("event_at").isNotNull())
              .dropDuplicates(["email", "source", "event", "event_at"]))
    subscribed = (contacts.select(T.normalize_email("email").alias("email"),
                                  (F.lower(F.trim("subscribed")) == "true").alias("_s"))
                  .groupBy("email").agg(F.max(F.coalesce("_s", F.lit(False))).alias("subscribed")))
    return events.join(subscribed, "email", "left").select("email", "event_at", "event", "source", "subscribed")


# ------------------------------------------------------------ naming

MAX_NAME_LENGTH = 63


def readable_name(label: str) -> str:
    """snake_case of a label: letters and digits kept, everything else one '_'."""
    spaced = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", label)
    name = re.sub(r"[^0-9A-Za-z]+", "_", spaced).strip("_").lower()
    return name or "column"


def conform_names(ids: Sequence[str], labels: dict[str, str], max_length: int = MAX_NAME_LENGTH) -> dict[str, str]:
    """Readable, unique names of at most ``max_length`` characters for source field ids.

    A field without a label keeps its id as the label. Names that clash
    after shortening get '_2', '_3', ... with the stem cut to make room, in
    the order of ``ids``.
    """
    out: dict[str, str] = {}
    taken: set[str] = set()
    for fid in ids:
        base = readable_name(labels.get(fid, fid))[:max_length]
        name, n = base, 1
        while name in taken:
            n += 1
            suffix = f"_{n}"
            name = base[:max_length - len(suffix)] + suffix
        taken.add(name)
        out[fid] = name
    return out


def conform_columns(df: DataFrame, labels: dict[str, str], max_length: int = MAX_NAME_LENGTH) -> DataFrame:
    """Every column of ``df`` under its conformed name; columns that are all NULL stay."""
    names = conform_names(df.columns, labels, max_length)
    return df.select(*[F.col(f"`{c}`").alias(names[c]) for c in df.columns])


# ------------------------------------------------------------ patches


def merge_patches(patches: DataFrame, key: str = "email") -> DataFrame:
    """Merge long-form patches (key, field, value, step) into one value per (key, field).

    NULL values never count. Two different non-NULL values from any steps are
    a conflict: the value is left NULL and ``conflict`` is true, with the
    candidates listed so the conflict can be resolved by hand.
    """
    present = patches.where(F.col("value").isNotNull())
    merged = present.groupBy(key, "field").agg(F.array_sort(F.collect_set("value")).alias("candidates"))
    conflict = F.size("candidates") > 1
    return merged.select(key, "field", F.when(~conflict, F.element_at("candidates", 1)).alias("value"),
                         conflict.alias("conflict"), "candidates")


def overlay_patch(base: DataFrame, patch: DataFrame, key: str = "email") -> DataFrame:
    """Base rows with every non-NULL patch value replacing the base value of the same key and column."""
    cols = [c for c in patch.columns if c != key and c in base.columns]
    p = patch.select(key, *[F.col(c).alias(f"_p_{c}") for c in cols])
    joined = base.join(p, key, "left")
    return joined.select(*[F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in cols else F.col(c)
                           for c in base.columns])


def patch_rows(wide: DataFrame, key: str, step: str) -> DataFrame:
    """A wide patch (one column per field) as long-form (key, field, value, step) rows."""
    fields = [c for c in wide.columns if c != key]
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                                  for c in fields]))
    return wide.select(key, stacked.alias("p")).select(key, "p.field", "p.value", F.lit(step).alias("step"))


# ------------------------------------------------------ column types

# Name tokens marking a column as an identifier, kept as text whatever it holds.
IDENTIFIER_TOKENS = ("address", "code", "email", "handle", "hash", "id", "name", "phone", "postal", "record",
                     "ref", "slug", "token", "url", "uri", "username", "uuid", "zip")
# Name tokens that let a column of yes/no/1/0 style values be boolean.
BOOLEAN_TOKENS = ("active", "allowed", "archived", "bounced", "can", "clicked", "disabled", "enabled", "flag",
                  "has", "hidden", "is", "opened", "sent", "should", "subscribed", "verified", "visible")
BOOLEAN_WORDS = ("true", "t", "yes", "y", "1", "false", "f", "no", "n", "0")
STRICT_BOOLEAN_WORDS = ("true", "false", "t", "f")

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_TS_TEXT = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
_INT_TEXT = r"^[+-]?(0|[1-9]\d*)$"
_DOUBLE_TEXT = r"^[+-]?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$"


def name_tokens(name: str) -> list[str]:
    spaced = re.sub(r"([a-z0-9])([A-Z])", r"\1 \2", name).lower()
    return [t for t in re.split(r"[^a-z0-9]+", spaced) if t]


def _real_date(y: Column, m: Column, d: Column) -> Column:
    return F.try_make_timestamp(y.cast("int"), m.cast("int"), d.cast("int"), F.lit(0), F.lit(0), F.lit(0)).isNotNull()


def _fits(v: Column) -> dict[str, Column]:
    """Per value, whether it fits each candidate type."""
    def ts_part(i):
        return F.regexp_extract(v, _TS_TEXT, i)
    is_date = v.rlike(_DATE_TEXT) & _real_date(F.substring(v, 1, 4), F.substring(v, 6, 2), F.substring(v, 9, 2))
    is_ts = (v.rlike(_TS_TEXT) & _real_date(ts_part(1), ts_part(2), ts_part(3))
             & (ts_part(4).cast("int") < 24) & (ts_part(5).cast("int") < 60) & (ts_part(6).cast("int") < 60))
    low = F.lower(v)
    return {
        "date": is_date,
        "timestamp": is_ts,
        "bool_wide": low.isin(*BOOLEAN_WORDS),
        "bool_strict": low.isin(*STRICT_BOOLEAN_WORDS),
        "bigint": v.rlike(_INT_TEXT) & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(_DOUBLE_TEXT) & v.try_cast("double").isNotNull(),
    }


def infer_strict_types(df: DataFrame) -> DataFrame:
    """One row per column: the first type every trimmed non-blank value fits, else 'string'.

    One aggregation counts, per column, the values fitting each type; the
    choice is made on those counts, so the table is scanned once.
    """
    profiles = []
    for name in df.columns:
        v = F.trim(F.col(f"`{name}`").cast("string"))
        present = v.isNotNull() & (v != "")
        counts = [F.count(F.when(present, 1)).alias("n")]
        counts += [F.count(F.when(present & fit, 1)).alias(k) for k, fit in _fits(v).items()]
        tokens = set(name_tokens(name))
        profiles.append(F.struct(F.lit(name).alias("column_name"),
                                 F.lit(bool(tokens & set(IDENTIFIER_TOKENS))).alias("ident"),
                                 F.lit(bool(tokens & set(BOOLEAN_TOKENS))).alias("bool_name"), *counts))
    p = df.agg(F.array(*profiles).alias("p")).select(F.explode("p").alias("p")).select("p.*")
    n = F.col("n")
    kind = (F.when(F.col("ident") | (n == 0), "string")
            .when(F.col("date") == n, "date")
            .when(F.col("timestamp") == n, "timestamp")
            .when((F.col("bool_wide") == n) & ((F.col("bool_strict") == n) | F.col("bool_name")), "boolean")
            .when(F.col("bigint") == n, "bigint")
            .when(F.col("double") == n, "double")
            .otherwise("string"))
    return p.select("column_name", kind.alias("inferred_type"))


def temporal_columns(df: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per column: share of non-blank values that are ISO dates or timestamps, and the type it implies."""
    profiles = []
    for name in df.columns:
        v = F.col(f"`{name}`").cast("string")
        present = v.isNotNull() & (F.trim(v) != "")
        parsed = present & TM.parse_iso_temporal(v).isNotNull()
        profiles.append(F.struct(F.lit(name).alias("column_name"),
                                 F.count(F.when(present, 1)).alias("n"),
                                 F.count(F.when(parsed, 1)).alias("ok"),
                                 F.count(F.when(parsed & TM.iso_has_time(v), 1)).alias("timed")))
    p = df.agg(F.array(*profiles).alias("p")).select(F.explode("p").alias("p")).select("p.*")
    share = F.when(F.col("n") > 0, F.col("ok") / F.col("n"))
    kind = (F.when(share >= threshold, F.when(F.col("timed") > 0, "timestamp").otherwise("date"))
            .otherwise("string"))
    return p.select("column_name", share.cast("double").alias("share"), kind.alias("temporal_type"))


# ------------------------------------------------------------------ jobs


def _export(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "audience_export")


def address_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return address_keys(_export(spark, root))


def changed_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    return changed_addresses(_export(spark, root))


def fuzz_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return fuzz_locations(_export(spark, root))


def scrub_contact_notes_job(spark: SparkSession, root: str) -> DataFrame:
    return scrub_contact_notes(_export(spark, root))


def age_updates_job(spark: SparkSession, root: str) -> DataFrame:
    return age_updates(_export(spark, root))


def parse_birthdays_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_birthdays(_export(spark, root))


def list_memberships_job(spark: SparkSession, root: str) -> DataFrame:
    return list_memberships(_export(spark, root))


def signup_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return signup_counts(read_table(spark, root, "programs"), _export(spark, root))


def referral_mentions_job(spark: SparkSession, root: str) -> DataFrame:
    return referral_mentions(read_table(spark, root, "programs"), _export(spark, root))


def program_name_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return program_name_keys(read_table(spark, root, "programs"))


def compare_contact_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_contact_keys(_export(spark, root), read_table(spark, root, "email_addresses"))


def identity_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    sources = {
        "program_claims": (read_table(spark, root, "program_claims"), "user_email"),
        "logged_time": (read_table(spark, root, "logged_time"), "user_email"),
        "audience_export": (_export(spark, root), "email"),
    }
    return identity_coverage(read_table(spark, root, "email_addresses"), sources)


def mirror_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    path = mirror_contacts(_export(spark, root), new_run_dir(spark, "contacts-mirror"))
    return spark.read.parquet(path)


def contact_events_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_events(_export(spark, root))


def contact_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_timeline(_export(spark, root))


def infer_strict_types_job(spark: SparkSession, root: str) -> DataFrame:
    return infer_strict_types(_export(spark, root))


def contact_temporal_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return temporal_columns(_export(spark, root))


def unified_events_job(spark: SparkSession, root: str) -> DataFrame:
    return unified_events(_export(spark, root), read_table(spark, root, "email_addresses"),
                          read_table(spark, root, "program_claims"))
