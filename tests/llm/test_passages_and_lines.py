"""Passage and line removal and benchmark overlap against brute force."""

import hashlib
import re

import pytest

from shopsense.llm.decontamination import find_contamination
from shopsense.llm.line_dedup import remove_repeated_lines
from shopsense.llm.substring_dedup import level_lengths, remove_repeated_passages
from tests.llm.rows import frame, key, rows


def passages_by_force(made, length):
    first = {}
    cut = [(i, (t or "").encode().split()) for i, t in made]
    for i, words in cut:
        for j in range(len(words) - length + 1 if i is not None else 0):
            window = tuple(words[j : j + length])
            first[window] = min(first.get(window, i), i)
    for i, words in cut:
        gone = [False] * len(words)
        for j in range(len(words) - length + 1 if i is not None else 0):
            if first[tuple(words[j : j + length])] < i:
                gone[j : j + length] = [True] * length
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        yield i, len(words), sum(gone), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length", [3, 13, 25])
def test_passages_equal_brute_force(spark, length):
    made = rows()
    found = remove_repeated_passages(frame(spark, made), length, chunk_bytes=9000).select("doc_id", "n_words", "n_removed", "kept_sha256")
    expected = sorted(passages_by_force(made, length), key=key)
    assert sorted(map(tuple, found.collect()), key=key) == expected
    assert sum(r[2] for r in expected) > 0


def test_levels_at_most_double():
    for n in range(1, 200):
        lengths = level_lengths(n)
        assert lengths[-1] == n and all(b <= 2 * a for a, b in zip(lengths, lengths[1:], strict=False))


def line_words(line):
    return re.findall("[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def lines_by_force(made, near_words):
    cut = [(i, [line_words(x) for x in t.split("\n")] if t else []) for i, t in made]
    for i, lines in cut:
        order = float("inf") if i is None else i
        gone, near = 0, 0
        for j, words in enumerate(lines):
            if not words:
                continue
            before = [w for k, ws in cut if k is not None and k < order for w in ws]
            if words in lines[:j] or words in before:
                gone += 1
            elif i is not None and len(words) >= near_words and any(len(w) >= near_words and one_edit(words, w) for w in before):
                near += 1
        yield i, gone + near, near


def test_lines_equal_brute_force(spark):
    made = rows(2)
    found = remove_repeated_lines(frame(spark, made), near_words=6, chunk_bytes=9000)
    expected = sorted(lines_by_force(made, 6), key=key)
    assert sorted(map(tuple, found.select("doc_id", "n_removed", "n_near").collect()), key=key) == expected
    assert sum(r[2] for r in expected) > 5


def test_lines_left(spark):
    made = [(1, "a b c\nkeep me\n--\n--"), (2, "A, b c!\nown line\n--"), (3, "own\nown\nown"), (4, None)]
    found = {r.doc_id: r.text for r in remove_repeated_lines(frame(spark, made)).collect()}
    assert found == {1: made[0][1], 2: "own line\n--", 3: "own", 4: None}


def contamination_by_force(made, items, window):
    sides = []
    for item, text in items:
        words = line_words(text or "")
        n = min(window, len(words))
        sides += [(tuple(words[j : j + n]), item) for j in range(len(words) - n + 1)] if n else []
    for i, text in made:
        words = line_words(text or "")
        hit, found = set(), set()
        for part, item in sides:
            for j in range(len(words) - len(part) + 1):
                if tuple(words[j : j + len(part)]) == part:
                    hit.update(range(j, j + len(part)))
                    found.add(item)
        names = ",".join(sorted(str(x) for x in found if x is not None))
        yield i, len(words), len(hit), len(found - {None}), hashlib.sha256(names.encode()).hexdigest(), bool(hit)


def test_contamination_equals_brute_force(spark):
    made = rows(3, 60)[:-1]
    text = [t for _, t in made if t]
    items = [(1, text[0]), (2, text[5][:150]), (10, text[5][40:120].upper()), (3, "Changed"), (4, None), (None, text[9]), (5, ""), (1, text[0]), (6, "sun1 moon2"), (7, "!?")]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    found = find_contamination(frame(spark, made), benchmark, chunk_bytes=9000)
    assert sorted((tuple(r)[:6] for r in found.collect()), key=key) == sorted(contamination_by_force(made, items, 10), key=key)
    assert found.where("not contaminated and kept_text <> ''").count() > 0


def test_few_items_among_many_chunks(spark):
    """Documents share nine words with an item, so most buckets hold only windows that no item has."""
    shared = "one two three four five six seven eight nine"
    made = [(i, f"{shared} w{i} x{i} y{i}") for i in range(60)]
    texts = [made[3][1]]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    found = find_contamination(frame(spark, made), benchmark, chunk_bytes=20)
    assert sorted((tuple(r)[:6] for r in found.collect()), key=key) == sorted(contamination_by_force(made, enumerate(texts), 10), key=key)


@pytest.mark.parametrize("job", [remove_repeated_passages, remove_repeated_lines, lambda d: find_contamination(d, d.select(d.doc_id.alias("item_id"), "text"))])
def test_empty_tables(spark, job):
    assert job(frame(spark, [])).collect() == []
    assert len(job(frame(spark, [(1, None), (None, "")])).collect()) == 2
