"""Personal data in texts: addresses, numbers and what boosted trees take for them.

Plain patterns find well-formed e-mail addresses, IP addresses, card and phone numbers. Wider
patterns propose further spans, such as addresses written out or numbers without a country code.
Boosted trees judge those by format and context, and a threshold per kind selects them.
"""

from __future__ import annotations

import functools
import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsense.llm.boosting import BoostedTrees
from shopsense.llm.words import pieces

KINDS = ("email", "ip", "card", "phone")
SAMPLE_TEXTS = 4000  # texts that the trees learn from, at most about
PRECISION = 0.98
Span = tuple[int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_PROPOSALS = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:\(at\)|\[at\]| at |@) ?[\w-]{1,64}(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[\w-]{1,64}){1,4}", re.ASCII),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?: ?(?:\[\.\]|\(\.\)|\.) ?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ ./-]{0,3}[0-9]{4}){2}[ ./-]{0,3}[0-9]{1,7}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:\+|00)?[0-9]{0,3}[ .-]{0,2}\(?[0-9]{2,5}\)?[ ./-]{1,3}[0-9]{2,4}(?:[ .-][0-9]{2,5}){0,3}(?![0-9])"),
}
_HINTS = re.compile(r"mail|contact|call|phone|tel|fax|mobile|card|visa|credit|ip\b|host|address|server", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def emails(text: str) -> Iterator[Span]:
    """Addresses around each @, in time that grows with the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def well_formed(text: str) -> dict[str, list[Span]]:
    """Leftmost spans of each kind that don't overlap and pass the kind's check."""
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    found["email"] = list(emails(text))
    if _DIGIT.search(text):
        found["ip"] = [m.span() for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
        found["card"] = [m.span() for m in _CARD.finditer(text) if m.end() - m.start() <= 37 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def proposals(text: str, found: dict[str, list[Span]]) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end of wider matches that no well-formed span of any kind overlaps."""
    taken = sorted(s for spans in found.values() for s in spans)
    starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    for k, kind in enumerate(KINDS):
        if kind == "email" or _DIGIT.search(text):
            for m in _PROPOSALS[kind].finditer(text):
                before = bisect_left(starts, m.end())  # spans that begin before this match ends
                if not before or ends[before - 1] <= m.start():
                    yield k, *m.span()


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format of a span and what stands around it."""
    span, before, after = text[start:end], text[max(0, start - 30) : start], text[end : end + 10]
    digits = _digits(span)
    return [
        kind, end - start, len(digits), len(digits) / max(1, end - start), len(re.findall("[0-9]+", span)),
        span.count("."), span.count("-"), span.count(" "), "(" in span, span[:1] == "+" or span[:2] == "00", "@" in span,
        " at " in span or "(at)" in span or "[at]" in span, " dot " in span or "(dot)" in span or "[dot]" in span,
        luhn(digits) if digits else 0, max((int(p) for p in re.findall("[0-9]{1,9}", span)), default=0) <= 255,
        bool(_HINTS.search(before)), before[-1:].isalnum() or before[-1:] in ("=", "\"", "/"), after[:1].isalnum() or after[:1] in ("\"", "/"),
        sum(c.isdigit() for c in before + after) / 40,
    ]


def disguised(text: str, kind: str, start: int, end: int) -> tuple[str, Span]:
    """A text with one well-formed span written as people write it to avoid plain patterns."""
    span = text[start:end]
    if kind == "email":
        span = span.replace("@", " (at) " if start % 2 else " at ").replace(".", " dot " if start % 3 else ".")
    elif kind == "ip":
        span = span.replace(".", "[.]")
    elif kind == "phone":
        span = re.sub(r"^\+[0-9]{1,3}[ .-]*", "" if start % 2 else "00", span)
    else:
        span = " / ".join(re.findall("[0-9]{1,4}", _digits(span)))
    return text[:start] + span + text[end:], (start, start + len(span))


def _examples(batches):
    """Labelled spans of a sample: disguised personal data, and proposals in the texts as they are."""
    for batch in batches:
        rows, labels, places = [], [], []
        for text in batch["text"].to_pylist():
            text = text or ""
            found, own = well_formed(text), zlib.crc32(text.encode()) << 31
            for k, start, end in proposals(text, found):
                rows.append(features(text, k, start, end))
                labels.append(0.0)
                places.append(own + start)
            for k, kind in enumerate(KINDS):
                for start, end in found[kind]:
                    changed, span = disguised(text[max(0, start - 60) : end + 60], kind, min(start, 60), min(start, 60) + end - start)
                    rows.append(features(changed, k, *span))
                    labels.append(1.0)
                    places.append(own + start)
        yield pa.RecordBatch.from_pydict({"x": pa.array(rows, pa.list_(pa.float64())), "y": pa.array(labels, pa.float64()), "place": pa.array(places, pa.int64())})


def _bounded(examples: DataFrame, most: int) -> DataFrame:
    """At most ``most`` examples, chosen by a hash of text and position; ``weight`` is how many each stands for.

    Each kind and label has an equal part of them; what one doesn't need goes to the larger ones.
    """
    sizes = examples.groupBy(F.col("x")[0].alias("kind"), "y").count().orderBy("count", "kind", "y").collect()  # two labels a kind
    if sum(n for *_, n in sizes) <= most:
        return examples.withColumn("weight", F.lit(1.0))
    parts = []
    for i, (kind, y, n) in enumerate(sizes):
        part = min(n, most // (len(sizes) - i))
        most -= part
        own = examples.where((F.col("x")[0] == kind) & (F.col("y") == y))
        parts.append(own.orderBy(F.xxhash64("place"), "x").limit(part).withColumn("weight", F.lit(n / max(1, part))))
    return functools.reduce(DataFrame.unionByName, parts)


def train(documents: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> tuple[BoostedTrees, list[float]]:
    """Trees and a threshold for each kind, from about ``sample_texts`` texts chosen by hash.

    Half of the examples fit the trees. On the other half, each threshold lies below the last score down to
    which a share of PRECISION is right, half-way to the next one. A kind without one selects nothing.
    """
    share = min(1.0, sample_texts / max(1, documents.count()))
    chosen = F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1_000_000)) < int(share * 1_000_000)
    examples = documents.select("text").where(chosen).mapInArrow(_examples, "x array<double>, y double, place long")
    rows = _bounded(examples, 20 * sample_texts).orderBy("x", "y").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), -1) if len(rows) else np.zeros((0, 19))
    y, weight, fit = rows["y"].to_numpy(float), rows["weight"].to_numpy(float), np.arange(len(rows)) % 2 == 0
    model = BoostedTrees(x[fit], y[fit])
    score, thresholds = model.predict(x[~fit]), []
    for kind in range(len(KINDS)):
        own = x[~fit][:, 0] == kind
        order = np.argsort(-score[own])
        counts = weight[~fit][own][order]
        right = np.cumsum(y[~fit][own][order] * counts) / np.cumsum(counts)
        good = np.flatnonzero((right >= PRECISION) & (np.arange(len(right)) >= 9))
        ranked = np.append(score[own][order], 0.0)
        thresholds.append(max(0.5, float(ranked[good[-1] : good[-1] + 2].mean())) if len(good) else 2.0)
    return model, thresholds


def _listed(found: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(found[kind]))


def find_personal_data(documents: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """One row per document of ``documents(doc_id, text)``: its personal data and a redacted text.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` count well-formed spans and ``base_sha256`` is over their list.
    ``spans`` lists all spans as kind:start:end, in characters, with those that the trees select.
    ``redacted`` has the kind in brackets in place of each span; overlapping spans are one.

    A null text is empty and has nothing; its redacted text is null. Repeated rows are answered one by
    one. Without examples to learn from, only well-formed spans are found. Other columns are ignored.
    """
    model, thresholds = train(documents, sample_texts)

    def find(batches):
        for batch in pieces(batches):
            rows = []
            for text in batch["text"].to_pylist():
                found = well_formed(text or "")
                base, counts = _listed(found), [len(found[k]) for k in KINDS]
                more = list(proposals(text or "", found))
                if more:
                    scores = model.predict(np.array([features(text, *span) for span in more], float))
                    for (k, start, end), score in zip(more, scores, strict=True):
                        if score >= thresholds[k]:
                            found[KINDS[k]].append((start, end))
                rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), _listed(found), _redacted(text, found)))
            names = ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "redacted"]
            kinds = [pa.int64()] * 4 + [pa.string()] * 3
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | {n: pa.array(c, t) for n, c, t in zip(names, columns, kinds, strict=True)})

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, redacted string")


def _redacted(text: str | None, found: dict[str, list[Span]]) -> str | None:
    spans = sorted((a, b, kind) for kind in KINDS for a, b in found[kind])
    if not spans:
        return text
    parts, end = [], 0
    for a, b, kind in spans:
        if a >= end:
            parts += [text[end:a], f"[{kind}]"]
        end = max(end, b)
    return "".join([*parts, text[end:]])
