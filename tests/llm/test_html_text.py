"""Main text of small made-up pages."""

import random
import time

import pytest

from shopsense.llm.html_text import extract_main_text, labelled_page, main_text, trained_model

LONG = "Rain fell on the hills all night and the river rose until it reached the old bridge near the mill."


@pytest.mark.parametrize("source, expected", [
    (None, ""), ("", ""), ("<p>", ""),
    (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>A &amp;  B</h1><p>{LONG}<p><b>x</b>y<br>z&nbsp;!</article><footer>&copy; me</footer>", f"A & B\n\n{LONG}\n\nxy z !"),
    (f"<body><div class='cookie-notice'><p>{LONG}</p></div><div id=content><p>{LONG}</p><div class=ad>{LONG}</div><form>Name <input></form></div><section id='comments'><p>{LONG}</p></section>", LONG),
    (f"<main><p title='a > b'>{LONG}</p><script>if (a < b) '<p>no</p>'</script><!-- <p>no</p> --><table><tr><td>1<td>2</table></main><aside>{LONG}</aside>", f"{LONG}\n\n1\n\n2"),
    (f"<html><head><meta charset=utf-8><title>T</title><style>p{{}}</style><body><article><p>{LONG}</article>", LONG),
    (f"<head><title>T</title><article><p>{LONG}</article>", LONG),
    (f"<article><p>One <svg class=x /><math/>two</p><p>{LONG}</p></article>", f"One two\n\n{LONG}"),
    (f"<article><p>One<button>Share<p>{LONG}</p><svg><path d=''><p>{LONG}</p><select><option>1</article>", f"One\n\n{LONG}\n\n{LONG}"),
    (f"<article><p>One <button><div>Share</div></button><object><object>no</object>no</object>two</p><p>{LONG}</p></article>", f"One two\n\n{LONG}"),
    (f"<body class='has-sidebar search'><article class='post tag-search'><p>{LONG}</article><div class='site-search'>{LONG}</div>", LONG),
    (f"<div class='post has-comments'><p>{LONG}</div><div class='comments'><p>{LONG}</div>", LONG),
    (f"<header><p>Site</p></header><article><header><h1>A headline of some words</h1></header><p>{LONG}</p></article>", f"A headline of some words\n\n{LONG}"),
    (f"<article><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> here.</p><p>{LONG}</p></article>", f"Let x=1 here.\n\n{LONG}"),
])
def test_pages(source, expected):
    assert main_text(source, trained_model()) == expected


def test_held_out_layouts():
    """Pages laid out with another seed than those learnt from."""
    rng, model, right, total = random.Random(1234), trained_model(), 0, 0
    for _ in range(200):
        page, labels = labelled_page(rng)
        chance = model.marginals(page)
        right += sum((chance[i] > 0.5) == (labels[i] == 1) for i, _ in page.blocks)
        total += len(page.blocks)
    assert right / total > 0.97


def test_odd_rows(spark):
    made = [(1, None, None), (1, "u", "<p>" * 3000 + LONG), (None, "u", "<" * 5000), (2, "u", "a < b & c &#0; &bogus; " + LONG)]
    table = spark.createDataFrame([(*r, "x", 1) for r in made], "page_id long, url string, html string, text string, n_chars int")
    found = extract_main_text(table).collect()
    assert len(found) == 4 and all(r.n_chars == len(r.text) for r in found)
    assert extract_main_text(table.limit(0)).count() == 0


def test_deep_nesting_takes_time_in_proportion():
    start = time.perf_counter()
    main_text("<div>" * 100_000 + LONG, trained_model())
    assert time.perf_counter() - start < 5
