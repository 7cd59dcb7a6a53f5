"""Epochs, local calendars and loose date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch unit thresholds: above the first the value is microseconds, above the
# second milliseconds, else seconds. Both equal the year-3000 instant in that unit.
MICROS_ABOVE = 32503680000000
MILLIS_ABOVE = 32503680000
# Largest valid epoch second (9999-12-31T23:59:59Z).
MAX_EPOCH_SECONDS = 253402300799

REPORT_ZONE = "America/New_York"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_unit(col) -> Column:
    t = _c(col)
    return (F.when(t.isNull(), None)
            .when(t > MICROS_ABOVE, F.lit("us"))
            .when(t > MILLIS_ABOVE, F.lit("ms"))
            .otherwise(F.lit("s")))


def epoch_seconds(col) -> Column:
    """Mixed-unit epoch value as (fractional) seconds."""
    t = _c(col)
    return (F.when(t > MICROS_ABOVE, t / 1_000_000)
            .when(t > MILLIS_ABOVE, t / 1_000)
            .otherwise(t))


def epoch_valid(col) -> Column:
    s = epoch_seconds(col)
    return (s >= 0) & (s <= MAX_EPOCH_SECONDS)


def epoch_instant(col) -> Column:
    """Instant of a mixed-unit epoch, truncated to the microsecond; NULL when impossible."""
    t = _c(col)
    micros = (F.when(t > MICROS_ABOVE, t)
              .when(t > MILLIS_ABOVE, t * 1_000)
              .otherwise(t * 1_000_000))
    return F.when(epoch_valid(t), F.timestamp_micros(F.floor(micros).cast("bigint")))


def local_date(ts, zone: str = REPORT_ZONE) -> Column:
    """Calendar date of an instant in a named zone."""
    return F.to_date(F.from_utc_timestamp(_c(ts), zone))


def local_hour_start(ts, zone: str = REPORT_ZONE) -> Column:
    """The instant at which the zone's local hour containing ``ts`` began.

    Exact for any offset: the microseconds into the local hour are subtracted
    from the instant itself, so repeated and skipped local hours at clock
    changes stay distinct instants.
    """
    t = _c(ts)
    local_micros = F.unix_micros(F.from_utc_timestamp(t, zone))
    return F.timestamp_micros(F.unix_micros(t) - F.pmod(local_micros, F.lit(3_600_000_000)))


def utc_date(ts) -> Column:
    return F.to_date(_c(ts))


_MONTHS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
_MONTH_NAMES = ("jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sep(?:t(?:ember)?)?|oct(?:ober)?"
                "|nov(?:ember)?|dec(?:ember)?")


def parse_loose_date(col) -> Column:
    """First of these formats that parses the trimmed text whole, else NULL.

    'YYYY-MM-DD', 'M/D/YYYY', 'M/D/YY' (00-29 is 20xx, else 19xx),
    'Mon D, YYYY' and 'Mon YYYY' (day 1), month names in any case, leading
    zeros optional. Impossible dates such as 2/30/2010 give NULL.
    """
    s = F.btrim(_c(col))
    iso = F.regexp_extract(s, r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 0)
    mdy = s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$")
    mdyy = s.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$")
    mon_d_y = s.rlike(rf"(?i)^(?:{_MONTH_NAMES}) \d{{1,2}}, \d{{4}}$")
    mon_y = s.rlike(rf"(?i)^(?:{_MONTH_NAMES}) \d{{4}}$")

    def ymd(y, m, d):
        return F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0))

    def num(pattern, idx):
        return F.regexp_extract(s, pattern, idx).cast("int")

    month_index = F.array_position(
        F.array(*[F.lit(m) for m in _MONTHS.split("|")]),
        F.lower(F.substring(s, 1, 3)))

    yy = num(r"^\d{1,2}/\d{1,2}/(\d{2})$", 1)
    century = F.when(yy <= 29, F.lit(2000)).otherwise(F.lit(1900))
    value = (
        F.when(iso != "", ymd(num(r"^(\d{4})", 1), num(r"^\d{4}-(\d{1,2})", 1),
                              num(r"^\d{4}-\d{1,2}-(\d{1,2})$", 1)))
        .when(mdy, ymd(num(r"/(\d{4})$", 1), num(r"^(\d{1,2})/", 1), num(r"^\d{1,2}/(\d{1,2})/", 1)))
        .when(mdyy, ymd(century + yy, num(r"^(\d{1,2})/", 1), num(r"^\d{1,2}/(\d{1,2})/", 1)))
        .when(mon_d_y, ymd(num(r"(\d{4})$", 1), month_index.cast("int"), num(r" (\d{1,2}),", 1)))
        .when(mon_y, ymd(num(r"(\d{4})$", 1), month_index.cast("int"), F.lit(1)))
    )
    return F.to_date(value)


_ISO_TEMPORAL = r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?Z?)?$"


def parse_iso_temporal(col) -> Column:
    """ISO 'YYYY-MM-DD' optionally followed by 'THH:MM:SS[.fff][Z]' (UTC), else NULL."""
    s = _c(col)
    ok = s.rlike(_ISO_TEMPORAL)

    def part(i):
        return F.regexp_extract(s, _ISO_TEMPORAL, i)

    frac = F.rpad(part(7), 6, "0")
    secs = F.coalesce(F.nullif(part(6), F.lit("")).cast("decimal(8,6)"), F.lit(0).cast("decimal(8,6)")) + \
        F.coalesce(F.nullif(frac, F.lit("000000")).cast("decimal(8,0)") / 1_000_000, F.lit(0)).cast("decimal(8,6)")
    ts = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        F.coalesce(F.nullif(part(4), F.lit("")).cast("int"), F.lit(0)),
        F.coalesce(F.nullif(part(5), F.lit("")).cast("int"), F.lit(0)),
        secs.cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(ok & (part(1).cast("int") >= 1), ts)


def iso_has_time(col) -> Column:
    """True when an ISO temporal text carries a time part other than midnight."""
    s = _c(col)
    t = F.regexp_extract(s, r"T(\d{2}:\d{2}:\d{2}(?:\.\d+)?)", 1)
    return (t != "") & ~t.rlike(r"^00:00:00(?:\.0+)?$")


def completed_years(birth, as_of) -> Column:
    """Whole years between two dates (one less before the birthday's month-day)."""
    b, a = _c(birth), _c(as_of)
    years = F.year(a) - F.year(b)
    before = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (years - F.when(before, 1).otherwise(0)).cast("int")
