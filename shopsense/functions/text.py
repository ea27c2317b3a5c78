"""Terms of free text: Han bigrams and lower-cased word runs, in order of appearance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HAN_RUN = r"\p{IsHan}+"
WORD_RUN = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]+"


def text_terms(v: Column) -> Column:
    """Terms of ``v`` as an array of strings.

    Every maximal run of Han characters gives each pair of adjacent
    characters (a lone character gives none); every maximal run of other
    letters or digits gives the run, lower-cased. Everything else is dropped;
    null gives an empty list. Built from native expressions, so it runs
    inside generated code with no Python.
    """
    runs = F.regexp_extract_all(F.coalesce(v, F.lit("")), F.lit(f"({HAN_RUN}|{WORD_RUN})"), 1)

    def terms_of(run: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.length(run) - 1), lambda i: F.substring(run, i, F.lit(2)))
        han = F.when(F.length(run) >= 2, pairs).otherwise(F.array().cast("array<string>"))
        return F.when(run.rlike(r"^\p{IsHan}"), han).otherwise(F.array(F.lower(run)))

    return F.flatten(F.transform(runs, terms_of))
