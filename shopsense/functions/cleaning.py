"""Cleaning rules for examination values and measured targets.

A value with three or more pieces when split on '.' (trailing empty pieces
ignored) is cut before the first '.' at position 2 or later (1-based):
'2.2.8' gives '2', '.5.3' gives '.5', and '1.25.' has two pieces and stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsense.functions.probe import DECIMAL_TEXT

# Words meaning the item was not measured: not done, not examined, declined.
NOT_MEASURED = ["未做", "未查", "弃查"]
# Unreadable targets longer than this keep only their first characters.
TARGET_PREFIX_CHARS = 4


def many_dots(v: Column) -> Column:
    """Three or more '.'-pieces, ignoring trailing empty pieces."""
    body = F.regexp_replace(v, r"\.+$", "")
    return F.size(F.regexp_extract_all(body, F.lit(r"(\.)"), 1)) >= 2


def cut_many_dots(v: Column) -> Column:
    """The text before the first '.' at position 2 or later."""
    return F.substring(v, F.lit(1), F.locate(".", v, 2) - 1)


def clean_cell(raw: Column) -> Column:
    """First matching rule: '<' or '>' anywhere gives ''; '-' gives '0.0'; many dots are cut.

    Null counts as ''. Other values are kept exactly, spaces and case included.
    """
    v = F.coalesce(raw, F.lit(""))
    return (F.when(v.contains("<") | v.contains(">"), F.lit(""))
            .when(v == "-", F.lit("0.0"))
            .when(many_dots(v), cut_many_dots(v))
            .otherwise(v))


def is_decimal(v: Column) -> Column:
    return v.rlike(DECIMAL_TEXT)


def clean_target(raw: Column) -> Column:
    """A measured target as a number, or null when it cannot be read.

    In order: drop spaces and '+'; cut many dots; with a '>' take instead the
    uncut text after the first '>'; not-measured words give null; text that
    is not a number and longer than 4 characters keeps its first 4.
    """
    s1 = F.regexp_replace(raw, r"[ +]", "")
    s2 = F.when(many_dots(s1), cut_many_dots(s1)).otherwise(s1)
    after_gt = F.substring(s1, F.locate(">", s1) + 1, F.lit(1 << 30))
    s3 = F.when(s1.contains(">"), after_gt).otherwise(s2)
    missing = F.lit(False)
    for word in NOT_MEASURED:
        missing = missing | s3.contains(word)
    s4 = F.when(missing, F.lit(None).cast("string")).otherwise(s3)
    s5 = F.when(~is_decimal(s4) & (F.length(s4) > TARGET_PREFIX_CHARS),
                F.substring(s4, 1, TARGET_PREFIX_CHARS)).otherwise(s4)
    return F.when(is_decimal(s5), s5.try_cast("double"))
