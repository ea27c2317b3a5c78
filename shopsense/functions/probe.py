"""Column rules for probe reports: addresses, clock text, numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, then digits.
INT_TEXT = r"^[+-]?[0-9]+$"
# Decimal text: optional sign, digits with at most one dot, at least one digit.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def int_text(c: Column) -> Column:
    """Trimmed integer text as INT; anything else is null."""
    t = F.trim(c)
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def double_text(c: Column) -> Column:
    """Trimmed text as DOUBLE, null when it does not read as a number."""
    return F.trim(c).try_cast("double")


def normalize_mac(c: Column) -> Column:
    """Any written form of a device address as six colon-joined lower-case pairs.

    Valid only as exactly 12 hex digits once separators are removed; null otherwise.
    Every element of every report passes here, so no pattern is matched.
    """
    for separator in ":.-":
        c = F.replace(c, F.lit(separator), F.lit(""))  # faster than translate
    h = F.lower(c)
    pairs = [F.substring(h, i, 2) for i in range(1, 12, 2)]
    return F.when((F.length(h) == 12) & F.unhex(h).isNotNull(), F.concat_ws(":", *pairs))


def normalize_probe(c: Column) -> Column:
    """Probe address as stored for lookups: trimmed, lower case."""
    return F.lower(F.trim(c))


def normalize_prefix(c: Column) -> Column:
    """Vendor prefix: trimmed, lower case, '-' read as ':'."""
    return F.translate(F.lower(F.trim(c)), "-", ":")


def parse_probe_time(c: Column) -> Column:
    """Probe clock text 'Wed Oct  1 13:07:00 2025' as a UTC timestamp.

    Runs of spaces count as one; the weekday word is skipped (Spark cannot
    parse weekday names) and the rest read as 'MMM d HH:mm:ss yyyy'.
    Null when it does not parse.
    """
    squeezed = F.regexp_replace(F.trim(c), " +", " ")
    rest = F.regexp_extract(squeezed, r"^[A-Za-z]+ (.+)$", 1)
    return F.try_to_timestamp(rest, F.lit("MMM d HH:mm:ss yyyy"))


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` (aligned to the epoch) holding ``ts``."""
    micros = F.unix_micros(ts)
    size = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))
