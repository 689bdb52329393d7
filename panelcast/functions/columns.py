"""Column expressions shared by the jobs.

All helpers return ``pyspark.sql.Column`` objects built from Spark's built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four six-hour slot labels of the consumption feed and the hour each starts.
SLOT_START_HOURS = {
    "De 00:00:00 a 05:59:59 h": 0,
    "De 06:00:00 a 11:59:59 h": 6,
    "De 12:00:00 a 17:59:59 h": 12,
    "De 18:00:00 a 23:59:59 h": 18,
}

# Canonical sector labels of the consumption feed, matched case-insensitively
# after trimming and Unicode composition.
SECTOR_LABELS = ["Indústria", "Residencial", "Serveis", "No especificat"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c, width: int = 5) -> Column:
    """Zone code as text, left-padded with zeros; never shortened."""
    s = F.trim(col_(c).cast("string"))
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)


# The characters a regular-expression ``\s`` matches: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind.

    A set trim instead of a regular expression: the same characters go, at the
    cost of one pass over each end of the text.
    """
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def compose_accents(c) -> Column:
    """Compose the decomposed accents that occur in the feed's labels.

    The only non-ASCII letters of the canonical labels are accented vowels, so
    composing a vowel followed by a combining acute or grave accent makes the
    comparison equal to one on NFC-normalised text.
    """
    text = col_(c)
    out = text
    pairs = [("a", "á", "à"), ("e", "é", "è"), ("i", "í", "ì"),
             ("o", "ó", "ò"), ("u", "ú", "ù"),
             ("A", "Á", "À"), ("E", "É", "È"), ("I", "Í", "Ì"),
             ("O", "Ó", "Ò"), ("U", "Ú", "Ù")]
    for base, acute, grave in pairs:
        out = F.replace(out, F.lit(base + "́"), F.lit(acute))
        out = F.replace(out, F.lit(base + "̀"), F.lit(grave))
    # Almost every label is already composed: only text holding a combining
    # accent pays for the twenty replacements.
    has_mark = F.contains(text, F.lit("́")) | F.contains(text, F.lit("̀"))
    return F.when(has_mark, out).otherwise(text)


def canonical_label(c, labels: list[str]) -> Column:
    """Map a dirty label to one of ``labels`` (case-insensitive), else null.

    Most texts are a label already and need no cleaning.
    """
    text = col_(c)
    known = F.create_map(*[F.lit(part) for label in labels for part in (label.lower(), label)])
    return F.when(text.isin(labels), text).otherwise(F.try_element_at(known, F.lower(compose_accents(strip_ws(text)))))


def slot_hour(c) -> Column:
    """Start hour of a known slot label; null otherwise."""
    hour = F.when(F.lit(False), F.lit(0))
    for label, start in SLOT_START_HOURS.items():
        hour = hour.when(col_(c) == label, start)
    return hour


def slot_timestamp(date_col, slot_col) -> Column:
    """Day text plus the start hour of a known slot label; null otherwise."""
    since_midnight = None
    for label, h in SLOT_START_HOURS.items():
        cond, start = col_(slot_col) == F.lit(label), F.make_dt_interval(hours=F.lit(h))
        since_midnight = F.when(cond, start) if since_midnight is None else since_midnight.when(cond, start)
    return parse_day(date_col) + since_midnight


def parse_date(c) -> Column:
    """ISO day text to a date.

    A cast reads days far faster than a pattern but takes other forms too, so it
    only gets texts that look like ``2024-01-31``.
    """
    text = col_(c)
    at = lambda place: F.substring(text, place, 1)
    plain = text.between("0001-01-01", "9999-12-31") & (F.length(text) == 10) & (at(5) == "-") & (at(8) == "-") \
        & at(10).between("0", "9")
    return F.when(plain, text.try_cast("date")).otherwise(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def parse_day(c) -> Column:
    """ISO day text to a timestamp at 00:00 (no time zone)."""
    return parse_date(c).cast("timestamp_ntz")


def parse_decimal_text(c) -> Column:
    """Trimmed text read as a decimal number with a point; anything else is null."""
    s = strip_ws(col_(c))
    ok = s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(ok, s.try_cast("double"))


def iso_weekday(ts) -> Column:
    """Monday 1 … Sunday 7."""
    return F.weekday(col_(ts)) + 1


def block_start(ts, hours: int = 6) -> Column:
    """Start of the ``hours``-long clock block holding ``ts``."""
    t = col_(ts)
    day = F.date_trunc("day", t).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", (F.hour(t) / hours).cast("int") * hours, day)


def hours_between(later, earlier) -> Column:
    """Whole hours from ``earlier`` to ``later``."""
    return F.timestamp_diff("HOUR", col_(earlier), col_(later))


def safe_div(num, den) -> Column:
    """Division that yields null on a zero or null denominator."""
    return F.try_divide(col_(num), col_(den))


def round_half_away(c, digits: int) -> Column:
    """Decimal rounding, halves away from zero (Spark's ``round``)."""
    return F.round(col_(c), digits)


def null_if_nan(c) -> Column:
    x = col_(c)
    return F.when(~F.isnan(x), x)
