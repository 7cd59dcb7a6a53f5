"""Contact jobs without a SQL twin, checked against plain Python on made-up rows.

Every name, address and date below is invented for the test; the rows
include blanks, NULLs, impossible dates and odd spacing.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from spark_marts.plans import contacts as C


def _birthday(text):
    """Plain-Python reading of the birthday formats."""
    if text is None:
        return None
    s = text.strip()
    months = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

    def make(y, m, d):
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None
    if m := re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", s):
        return make(int(m[1]), int(m[2]), int(m[3]))
    if m := re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s):
        return make(int(m[3]), int(m[1]), int(m[2]))
    if m := re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2})", s):
        yy = int(m[3])
        return make((2000 if yy <= 29 else 1900) + yy, int(m[1]), int(m[2]))
    if m := re.fullmatch(r"([A-Za-z]+) (\d{1,2}), (\d{4})", s):
        if m[1][:3].lower() in months:
            return make(int(m[3]), months.index(m[1][:3].lower()) + 1, int(m[2]))
    if m := re.fullmatch(r"([A-Za-z]+) (\d{4})", s):
        if m[1][:3].lower() in months:
            return make(int(m[2]), months.index(m[1][:3].lower()) + 1, 1)
    return None


BIRTHDAYS = ["2001-02-03", "2001-2-3", " 2/29/2004 ", "2/30/2010", "7/4/29", "7/4/30", "Oct 2001",
             "nov 5, 1999", "Sept 5, 1999", "", None, "5 Oct 2001", "2001-02-03T00:00:00Z", "13/1/2001"]


def test_parse_birthdays_matches_python(spark):
    rows = [(f"p{i}@example.org", b) for i, b in enumerate(BIRTHDAYS)]
    df = spark.createDataFrame(rows, "email string, birthday string")
    got = {r["email"]: r["birthday_date"] for r in C.parse_birthdays(df).collect()}
    assert got == {e: _birthday(b) for e, b in rows}


def _python_type(name, values):
    vals = [v.strip() for v in values if v is not None and v.strip() != ""]
    tokens = set(C.name_tokens(name))
    if not vals or tokens & set(C.IDENTIFIER_TOKENS):
        return "string"

    def real(y, m, d):
        try:
            dt.date(int(y), int(m), int(d))
            return True
        except ValueError:
            return False

    def is_date(v):
        return re.fullmatch(r"\d{4}-\d{2}-\d{2}", v) and real(v[:4], v[5:7], v[8:10])

    def is_ts(v):
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?", v)
        return m and real(m[1], m[2], m[3]) and int(m[4]) < 24 and int(m[5]) < 60 and int(m[6]) < 60
    if all(is_date(v) for v in vals):
        return "date"
    if all(is_ts(v) for v in vals):
        return "timestamp"
    low = [v.lower() for v in vals]
    if all(v in C.BOOLEAN_WORDS for v in low) and (
            all(v in C.STRICT_BOOLEAN_WORDS for v in low) or tokens & set(C.BOOLEAN_TOKENS)):
        return "boolean"
    if all(re.fullmatch(r"[+-]?(0|[1-9]\d*)", v) and -2**63 <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(re.fullmatch(r"[+-]?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", v) for v in vals):
        return "double"
    return "string"


COLUMNS = {
    "userId": ["1", "2"],
    "signup_date": ["2026-01-02", " 2026-02-28 ", None, ""],
    "bad_date": ["2026-02-30"],
    "seen": ["2026-01-02T03:04:05Z", "2026-01-02 03:04:05.123+0200"],
    "isActive": ["yes", "no", "1"],
    "plain_flag_words": ["yes", "no"],
    "plainBool": ["TRUE", "f"],
    "count": ["10", "-3", "0"],
    "padded": ["007"],
    "ratio": ["1.5", "2e3", "7"],
    "huge": ["99999999999999999999"],
    "empty": [None, " "],
    "notes": ["hello"],
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_infer_strict_types_matches_python(spark, name):
    values = COLUMNS[name]
    df = spark.createDataFrame([(v,) for v in values], f"`{name}` string")
    got = {r[0]: r[1] for r in C.infer_strict_types(df).collect()}
    assert got == {name: _python_type(name, values)}


def test_temporal_columns_share_and_type(spark):
    rows = [("2026-01-01", "2026-01-01T10:00:00Z", "x"), ("2026-01-02", "2026-01-02", None),
            ("", "2026-01-03T00:00:00", "2026-01-01"), (None, "nope", "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = {r[0]: (r[1], r[2]) for r in C.temporal_columns(df).collect()}
    assert got["a"] == (1.0, "date")
    assert got["b"][0] == pytest.approx(0.75) and got["b"][1] == "string"
    assert got["c"][1] == "string"


def test_contact_timeline_orders_history(spark):
    rows = [("A@x.org", "true", "2026-01-01T10:00:00.000Z", None, "2026-01-01", None, "2026-03-01"),
            ("a+tag@x.org", "false", "2026-01-01T10:00:00.000Z", "2026-02-01", None, None, None),
            ("b@x.org", "false", "2026-01-01", None, None, None, None)]
    cols = "email string, subscribed string, " + ", ".join(f"{c} string" for c in C.EVENT_COLUMNS)
    out = C.contact_timeline(spark.createDataFrame(rows, cols)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["email"] == "a@x.org"
    assert r["first_event_date"] == dt.date(2026, 1, 1)
    assert r["first_day_events"] == "signedUp, workshopAttended"
    assert r["history"] == "lastEmailOpened, summerShipApproved, signedUp, workshopAttended"


def test_merge_patches_flags_conflicts(spark):
    # Made-up patches from two enrichment steps.
    rows = [("a@x.org", "city", "Oslo", "geo"), ("a@x.org", "city", "Oslo", "fix"),
            ("a@x.org", "state", "NY", "geo"), ("a@x.org", "state", "ny", "fix"),
            ("b@x.org", "city", None, "geo"), ("b@x.org", "city", "Rome", "fix"), ("c@x.org", "city", None, "geo")]
    df = spark.createDataFrame(rows, "email string, field string, value string, step string")
    got = {(r["email"], r["field"]): (r["value"], r["conflict"]) for r in C.merge_patches(df).collect()}
    assert got == {("a@x.org", "city"): ("Oslo", False), ("a@x.org", "state"): (None, True),
                   ("b@x.org", "city"): ("Rome", False)}


def test_overlay_patch_keeps_base_where_patch_is_null(spark):
    base = spark.createDataFrame([("a", "1", "x"), ("b", "2", "y")], "email string, p string, q string")
    patch = spark.createDataFrame([("a", None, "X"), ("c", "9", "Z")], "email string, p string, q string")
    got = sorted(map(tuple, C.overlay_patch(base, patch).collect()))
    assert got == [("a", "1", "X"), ("b", "2", "y")]


def test_conform_names_are_readable_unique_and_short():
    ids = ["f1", "f2", "f3", "f4", "f5"]
    labels = {"f1": "First Name", "f2": "first-name", "f3": "A very long label that goes on", "f4": "firstName"}
    names = C.conform_names(ids, labels, max_length=12)
    assert names == {"f1": "first_name", "f2": "first_name_2", "f3": "a_very_long_", "f4": "first_name_3",
                     "f5": "f5"}
    assert all(len(n) <= 12 for n in names.values())


def test_conform_columns_keeps_all_null_columns(spark):
    df = spark.createDataFrame([(1, None)], "fa int, fb string")
    out = C.conform_columns(df, {"fa": "Count", "fb": "Empty Field"})
    assert out.columns == ["count", "empty_field"] and out.first()["empty_field"] is None
