"""Main text of web pages, by a graphical model over the tree of elements.

Each element is content or not. What it looks like speaks for one of the two, and so does its parent:
parts of an article are mostly content, parts of a menu are not. Messages pass from the leaves up
and from the root down, and give each element's chance given the whole page. The model is learnt
from labelled pages, which are laid out here in many ways from the parts that pages are made of.
"""

from __future__ import annotations

import functools
import html
import math
import random
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LABELLED_PAGES = 800
_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|iframe)\b" + _ATTRIBUTES + r">.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)(" + _ATTRIBUTES + ")>", re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_OMITTED = frozenset("annotation button object select svg".split())  # left out with all that is in them
_OMITTED_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)(" + "|".join(sorted(_OMITTED)) + r")(?=[\s/>])" + _ATTRIBUTES + ">", re.DOTALL | re.IGNORECASE)
_EDGE = re.compile(r"</?(?:a|" + "|".join(sorted(_BLOCKS)) + r")(?=[\s/>])", re.IGNORECASE)
_CLOSES = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "tr": ("tr", ("table",)), "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table"))}
#: Words in names of elements that are not content, and of those that are.
ASIDE_WORDS = """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer form gdpr header
    login masthead menu modal nav navbar navigation newsletter notice notification outbrain pagination pager popup promo promoted promotion recommended related replies reply respond
    search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar widget""".split()
# Names that begin so tell what an element's article is about or what state it is in, not what the element is.
QUALIFIERS = "author category format has hide is no show status tag type with without".split()
CONTENT_WORDS = "article articlebody body content entry main maincontent post postbody prose story text".split()
_TAG_SIGNS = {"nav": -1, "header": -1, "footer": -1, "aside": -1, "form": -1, "menu": -1, "dialog": -1, "article": 1, "main": 1}
_NAME_WORDS = {w: -1 for w in ASIDE_WORDS} | {w: 1 for w in CONTENT_WORDS}


@dataclass
class Page:
    """Elements in page order, each after its parent, and blocks of text with the element they are in."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["root"])
    names: list[int] = field(default_factory=lambda: [0])
    chars: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


@functools.lru_cache(maxsize=4096)
def name_sign(attributes: str) -> int:
    """-1 or 1 if the names in an element's attributes speak against or for content, else 0.

    A name of several words that begins with a qualifier, such as tag-search or has-comments, says neither.
    """
    names = [re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) for m in _NAMED.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]
    words = [w for name in names if len(name) == 1 or name[0] not in QUALIFIERS for w in name]
    signs = [_NAME_WORDS[w] for w in words if w in _NAME_WORDS]
    return min(signs, default=0)


def _is_empty(tag: str, token: str) -> bool:
    """Whether a start tag is all of its element: only drawings and formulas may close themselves."""
    return tag in ("svg", "math") and token.endswith("/>")


def omitted_ends(source: str) -> dict[int, int]:
    """Where elements that are left out end, by where their start tags end; those never closed are missing."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {tag: [] for tag in _OMITTED}
    for token in _OMITTED_TAG.finditer(source):
        if not token[2]:
            continue
        starts = opened[token[2].lower()]
        if not token[1]:
            if not _is_empty(token[2].lower(), token[0]):
                starts.append(token.end())
        elif starts:
            ends[starts.pop()] = token.end()
    return ends


def parse(source: str) -> Page:
    """Elements and text blocks of a page; unclosed and stray tags are mended as browsers do."""
    page, stack, text, inside_link, end = Page(), [("root", 0)], [], 0, 0
    node, ends = 0, omitted_ends(source)
    depths: dict[str, list[int]] = {}  # where elements of each tag are open

    def finish() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            page.blocks.append((node, block))
            page.chars[node] += len(block)

    def leave(depth: int) -> None:
        nonlocal node, inside_link
        if any(t in _BLOCKS for t, _ in stack[depth:]):
            finish()
        inside_link -= sum(t == "a" for t, _ in stack[depth:])
        for t, _ in stack[depth:]:
            depths[t].pop()
        del stack[depth:]
        node = stack[-1][1]

    def last(tags: tuple[str, ...] | list[str], stop: tuple[str, ...] = ()) -> int:
        """Depth of the innermost open element with one of the tags, 0 if there is none inside those to stop at."""
        innermost = lambda some: max((depths[t][-1] for t in some if depths.get(t)), default=0)
        depth = innermost(tags)
        return depth if depth >= innermost(stop) else 0

    while token := _TOKEN.search(source, end):
        if token.start() > end:
            piece = source[end : token.start()]
            text.append(piece)
            page.linked[node] += len(piece) if inside_link else 0
        end = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if token[2]:
            if depth := last((tag,)):
                leave(depth)
            continue
        if tag in _OMITTED:
            if not _is_empty(tag, token[0]):  # one never closed ends where the next block or link begins or ends
                edge = None if end in ends else _EDGE.search(source, end)
                end = ends.get(end) or (edge.start() if edge else len(source))
            continue
        if tag == "head":  # has no text of its own: any text ends it, with or without an end tag
            continue
        if tag in _BLOCKS:
            if depth := last(("p",), ("table", "td", "th")):
                leave(depth)
            if tag in _CLOSES and (depth := last(_CLOSES[tag][0].split(), _CLOSES[tag][1])):
                leave(depth)
            finish()
        elif tag == "br":
            text.append(" ")
        if tag in _VOID or _is_empty(tag, token[0]):
            continue
        if tag in _BLOCKS:
            page.parents.append(node)
            page.tags.append(tag)
            own_header = tag == "header" and depths.get("article")  # holds the headline
            sign = 0 if tag in ("html", "body") or not token[4] else name_sign(token[4])  # names there are about the whole page
            page.names.append(sign or (0 if own_header else _TAG_SIGNS.get(tag, 0)))
            page.chars.append(0)
            page.linked.append(0)
            node = len(page.tags) - 1
        inside_link += tag == "a"
        depths.setdefault(tag, []).append(len(stack))
        stack.append((tag, node))
    text.append(source[end:])
    finish()
    return page


def looks(page: Page, i: int) -> tuple[str, ...]:
    """What speaks for or against an element, from the element alone."""
    chars, tag = page.chars[i], page.tags[i]
    links = page.linked[i] / chars if chars else 0
    return ("tag " + tag, f"chars {min(8, chars.bit_length())}", f"links {min(3, math.ceil(links * 3))}")


class TreeModel:
    """The chance of content given the parent, by what tag and names tell, and weights of further looks.

    The weights are fitted to what the parent leaves open, so nothing counts twice.
    """

    def __init__(self, pages: list[tuple[Page, list[int | None]]]) -> None:
        counts = {(sign, up): [1.0, 1.0] for sign in (-1, 0, 1) for up in (0, 1)}
        rows = []
        for page, labels in pages:
            for i, own in enumerate(labels):
                up = labels[page.parents[i]] if i else None
                if own is not None and up is not None:
                    counts[page.names[i], up][own] += 1
                    rows.append((looks(page, i), own, (page.names[i], up)))
        self.given = {k: (a / (a + b), b / (a + b)) for k, (a, b) in counts.items()}
        vocabulary = {w: k for k, w in enumerate(sorted({w for look, _, _ in rows for w in look}))}
        x = np.array([[vocabulary[w] for w in look] for look, _, _ in rows])
        y = np.array([own for _, own, _ in rows], float)
        known = np.array([math.log(self.given[k][1] / self.given[k][0]) for _, _, k in rows])
        weights = np.zeros(len(vocabulary))
        for _ in range(300):
            error = y - 1 / (1 + np.exp(-(weights[x].sum(axis=1) + known)))
            weights += 8.0 * (np.bincount(x.ravel(), np.repeat(error, x.shape[1]), len(weights)) / len(y) - 1e-3 * weights)
        self.weights = {w: float(weights[k]) for w, k in vocabulary.items()}
        self.odds: dict[tuple[str, ...], float] = {}

    def odds_of(self, look: tuple[str, ...]) -> float:
        """How much more likely content looks so than the rest."""
        if look not in self.odds:
            self.odds[look] = math.exp(max(-20.0, min(20.0, sum(self.weights.get(w, 0.0) for w in look))))
        return self.odds[look]

    def marginals(self, page: Page) -> list[float]:
        """Chance of content for each element, by messages to the root and back."""
        n, parents, given = len(page.tags), page.parents, self.given
        up0, up1 = [1.0] * n, [self.odds_of(looks(page, i)) for i in range(n)]
        to0, to1 = [1.0] * n, [1.0] * n
        for i in range(n - 1, 0, -1):
            k = parents[i]
            (a0, a1), (b0, b1) = given[page.names[i], 0], given[page.names[i], 1]
            m0, m1 = a0 * up0[i] + a1 * up1[i], b0 * up0[i] + b1 * up1[i]
            to0[i], to1[i] = m0 / (m0 + m1), m1 / (m0 + m1)
            up0[k] *= to0[i]
            up1[k] *= to1[i]
            total = up0[k] + up1[k]
            up0[k], up1[k] = max(up0[k] / total, 1e-200), max(up1[k] / total, 1e-200)
        chance = [up1[0] / (up0[0] + up1[0])] * n
        for i in range(1, n):
            k = parents[i]
            (a0, a1), (b0, b1) = given[page.names[i], 0], given[page.names[i], 1]
            without0, without1 = (1 - chance[k]) / max(to0[i], 1e-200), chance[k] / max(to1[i], 1e-200)
            own0, own1 = up0[i] * (without0 * a0 + without1 * b0), up1[i] * (without0 * a1 + without1 * b1)
            chance[i] = own1 / (own0 + own1)
        return chance


_CONTENT, _ASIDE = "", ""


def labelled_page(rng: random.Random) -> tuple[Page, list[int | None]]:
    """A page laid out at random, with 1 for elements of the article, 0 for others, None for empty ones."""

    def words(least: int, most: int, mark: str) -> str:
        return mark + " ".join("w" * rng.randint(2, 9) for _ in range(rng.randint(least, most)))

    def named(pool: list[str]) -> str:
        return f' {rng.choice(["class", "id"])}="{rng.choice(["", "x-", "site-"])}{rng.choice(pool)}"' if rng.random() < 0.9 else ""

    def links() -> str:
        return "<ul>" + "".join(f"<li><a href='/'>{words(1, 4, _ASIDE)}</a></li>" for _ in range(rng.randint(2, 8))) + "</ul>"

    def aside() -> str:
        tag = rng.choice(["nav", "header", "footer", "aside", "form", "div", "div", "div", "section"])
        name = named(ASIDE_WORDS) if tag in ("div", "section") or rng.random() < 0.3 else ""
        inner = rng.choice([links, lambda: words(2, 25, _ASIDE), lambda: f"<p>{words(3, 40, _ASIDE)}</p>", lambda: f"<h3>{words(1, 3, _ASIDE)}</h3>" + f"<p>{words(5, 40, _ASIDE)}</p>" * rng.randint(1, 4)])
        return f"<{tag}{name}>{inner()}</{tag}>"

    def part() -> str:
        tag = rng.choices(["p", "h2", "h3", "blockquote", "pre", "li", "td", "div", "figcaption"], [30, 3, 1, 2, 1, 3, 1, 2, 1])[0]
        body = words(1, 8 if tag[0] == "h" else 90, _CONTENT)
        wrapped = {"li": "<ul><li>{}<li>{}</ul>", "td": "<table><tr><td>{}<td>{}</table>", "figcaption": "<figure><figcaption>{}</figcaption></figure>"}
        return wrapped.get(tag, f"<{tag}>{{}}</{tag}>").replace("{}", body)

    def article() -> str:
        parts = [f"<h1>{words(2, 12, _CONTENT)}</h1>"] * (rng.random() < 0.9) + [part() if rng.random() < 0.95 else aside() for _ in range(rng.randint(1, 14))]
        tag = rng.choice(["article", "article", "main", "div", "section"])
        name = named(CONTENT_WORDS) if tag in ("div", "section") or rng.random() < 0.3 else ""
        return f"<{tag}{name}>{''.join(parts)}</{tag}>"

    body = [aside() for _ in range(rng.randint(0, 4))] + [article()] + [aside() for _ in range(rng.randint(0, 4))]
    if rng.random() < 0.3:
        body = [f"<div>{''.join(body)}</div>"]
    page = parse(f"<html><body>{''.join(body)}</body></html>")
    content, rest = [0] * len(page.tags), [0] * len(page.tags)
    for i, text in page.blocks:
        (content if text[0] == _CONTENT else rest)[i] += len(text)
    for i in range(len(page.tags) - 1, 0, -1):
        content[page.parents[i]] += content[i]
        rest[page.parents[i]] += rest[i]
    return page, [int(c > r) if c + r else None for c, r in zip(content, rest, strict=True)]


@functools.cache
def trained_model(pages: int = LABELLED_PAGES, seed: int = 9) -> TreeModel:
    rng = random.Random(seed)
    return TreeModel([labelled_page(rng) for _ in range(pages)])


def main_text(source: str | None, model: TreeModel) -> str:
    """The article's blocks in page order, with an empty line between them."""
    page = parse(source or "")
    chance = model.marginals(page)
    return "\n\n".join(text for i, text in page.blocks if chance[i] > 0.5)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page of ``pages(page_id, url, html)`` with its main ``text`` and ``n_chars``.

    The text is the article: without menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments. Character references are decoded and white space in a block is one space.

    A null or empty page, or one without an article, has an empty text. Repeated rows are answered one
    by one. Other columns are ignored.
    """
    model = trained_model()

    def extract(batches):
        for batch in batches:
            texts = [main_text(source, model) for source in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
