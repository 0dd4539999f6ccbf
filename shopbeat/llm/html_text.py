"""Main text of web pages by a graphical model over the tree of their elements.

Every block element is in one of three states: it holds both content and surroundings (like the body), it is
content, or it is surroundings. Parent-child potentials say how states follow each other down the tree, and
each element's tag, name words and links speak for its own state. Messages passed up and then down the tree
give exact marginals, and text is kept unless its element is more likely surroundings than not. All
potentials are estimated from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MIXED, CONTENT, OTHER = range(3)
_LABEL = "data-label"
_HIDDEN = ("script", "style", "template", "noscript", "svg", "title", "textarea", "select", "iframe", "object")
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*+)")
_ATTRIBUTES = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>)")
_HIDDEN_ENDS = {name: re.compile(rf"</{name}(?![a-z0-9-])", re.I) for name in _HIDDEN}
_NAMED = re.compile(r"\b(class|id|role|data-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements inside a line of text; all others start a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data dfn em font i img input ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr del picture source".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag that ends an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}

_CELLS = "<table>" + "<tr><td>Text<td>Text" * 10 + "</table>"
_SOURCES = "<ul>" + "<li><a>Source</a>" * 12 + "</ul>"
_PARAGRAPHS = "<p>Text" * 8 + "<ul>" + "<li>Point" * 4 + "</ul><h2>Part</h2>" + "<p>Text" * 8
#: Made-up pages with the state of subtrees in ``data-label``; unlabelled elements are mixed.
LABELLED_PAGES = tuple(page.replace("@P@", _PARAGRAPHS).replace("@C@", _CELLS).replace("@S@", _SOURCES) for page in (
    """<html><body><header data-label=other><div class=logo>Site</div><nav class=menu><ul><li><a>Home</a><li><a>News</a></ul>
    </nav></header><div class="ad banner" data-label=other>Buy now</div><article data-label=content><h1>Title</h1>@P@<form class=newsletter data-label=other><p>Sign up</form><ul><li>Point<li>Point</ul><blockquote><p>Said</blockquote><aside data-label=other class=related>
    <h3>Related</h3><ul><li><a>More</a></ul></aside></article><section id=comments class=comments data-label=other><h2>Comments</h2>
    <div class=comment><p>First</p></div><form><p>Reply</form></section><footer data-label=other><p>Legal</p><ul><li><a>About</a></ul>
    </footer></body></html>""",
    """<body><div id=wrapper class=page><div class="top header" data-label=other><p>Name</p></div><ul class="nav breadcrumb" data-label=other>
    <li><a>Up</a></ul><div class="main container"><div class="post content entry" data-label=content><h1>Title</h1><div class="text body">@P@</div><p>Text
    <pre>code</pre>@C@<div class="share social" data-label=other><a>Send</a></div><p>Text</div>
    <div class="sidebar widget" data-label=other><h3>Topics</h3><p>List</p><div class="promo sponsored advert ads"><p>Offer</p></div></div></div>
    <div class="cookie notice consent popup" data-label=other><p>We use cookies</p><form class=newsletter><p>Sign up</p></form></div>
    <div class="footer copyright" data-label=other><p>Terms</p></div></div></body>""",
    """<body><nav data-label=other><ul><li><a>One</a><li><a>Two</a></ul></nav><main><aside class=notice role=alert data-label=other><p>Notice</aside>
    <article data-label=content><header><h1>Title</h1></header><section class="story prose"><h2>Part</h2>@P@<figure><figcaption>View</figcaption></figure>
    </section><dl><dt>Word<dd>Sense</dl><ol><li>Step<li>Step</ol></article><div class="disqus replies" data-label=other><ul><li><p>Reply</ul></div>
    </main><div class=ad data-label=other>Offer</div><footer data-label=other>Legal</footer></body>""",
    """<body><div class=ad data-label=other>Offer</div><form data-label=other class=search><p>Find</form><main data-label=content><h1>Title</h1>
    @P@<h3>Part</h3><p>Text<p>Text</main><aside data-label=other><p>Aside<p>More</aside><footer data-label=other><p>Legal</footer></body>""",
    """<body><div class="article main" data-label=content>@P@</div><div class="comments" data-label=other><p>Reply</div></body>""",
    """<body><h1 data-label=content>Title</h1><p data-label=content>Text<p data-label=content>Text<p data-label=content>Text
    <div class=menu data-label=other><a>Next</a></div></body>""",
    """<body><article data-label=content><h1>Title</h1>@P@<p><a>Linked</a><p><a>Linked</a><h2>Sources</h2>@S@<ol><li><a>Five</a><li><a>Six</a></ol><button data-label=other>Send</button><p>Text</article>
    <button data-label=other>Up</button><form data-label=other><label>Name</label><button>Go</button></form></body>""",
    """<body><table><tr data-label=other><td><a>Home</a><td><a>News</a><td><a>Shop</a></tr><tr><td data-label=other><a>One</a><br><a>Two</a>
    <td data-label=content><h1>Title</h1>@P@</tr><tr data-label=other><td><a>Terms</a></tr></table></body>""",
    """<body><table><tr><td data-label=other><a>Home</a><td data-label=other><a>News</a></tr><tr><td data-label=content>Text</tr><tr>
    <td data-label=content><p>Text<p>Text</tr></table></body>""",
    """<body><div data-label=content><div><h1>Title</h1></div><div>Text</div><div><div><p>Text<p>Text</div></div><div><p>Text</div></div></body>""",
    """<body><div data-label=content><p>Text</div><div data-label=content><div>Text</div><div>Text</div></div></body>""",
))


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """``(start, end, slash, name, attributes)`` of the page's tags; comments and hidden elements have no name.

    The scan only moves forward, however the page is made up: what is once found to have no end is not looked
    for again. A quote without an end makes later tags end at their first ``>``; an element that hides its
    content but never ends hides nothing, save for scripts and styles, which run to the end of the page.
    """
    last, quotes, endless = page.rfind(">"), True, set()
    at = page.find("<")
    while 0 <= at < last:
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4)
            end = len(page) if end < 0 else end + 3
            yield at, end, "", "", ""
        elif page[at + 1] in "!?":
            end = page.find(">", at) + 1
            yield at, end, "", "", ""
        elif tag := _TAG.match(page, at):
            found = _ATTRIBUTES.match(page, tag.end()) if quotes else None
            quotes = found is not None
            end = (found.end() if found else page.find(">", tag.end())) + 1
            slash, name, attributes = tag[1], tag[2].lower(), page[tag.end() : end - 1]
            if name in _HIDDEN and not slash and name not in endless and not (name == "svg" and attributes.endswith("/")):
                close = _HIDDEN_ENDS[name].search(page, end)
                if close:
                    end, name = close.start(), ""
                elif name in ("script", "style"):
                    end, name = len(page), ""
                else:
                    endless.add(name)
            yield at, end, slash, name, attributes
        else:
            end = at + 1
        at = page.find("<", end)


@dataclass
class _Tree:
    """Block elements in page order: parent, features and given label of each, and the text pieces."""

    parents: list[int]
    features: list[tuple[str, ...]]
    labels: list[int | None]
    pieces: list[tuple[int, str]]


def parse_page(page: str) -> _Tree:
    """The tree of block elements; tags may be unclosed, unopened or nested to any depth."""
    tree = _Tree([-1], [("root",)], [None], [])
    stack, open_ = [("", 0)], Counter()
    text: list[str] = []
    linked, sizes = [0], [0]  # characters of each element's own text, in links and in all
    at = in_link = 0

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            tree.pieces.append((stack[-1][1], words))
        text.clear()

    def close(depth: int) -> None:
        flush()
        for name, _ in stack[depth:]:
            open_[name] -= 1
        del stack[depth:]

    def take(piece: str) -> None:
        text.append(piece)
        size = len(piece.strip())
        linked[stack[-1][1]] += size * in_link
        sizes[stack[-1][1]] += size

    for start, end, slash, name, attributes in _tags(page):
        if start > at:
            take(page[at:start])
        at = end
        if not name:
            continue
        if name == "a":
            in_link = 0 if slash else 1
        if name in INLINE:
            continue
        if name in _VOID:
            text.append(" ")
            continue
        if slash:
            if open_[name] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
            continue
        flush()
        ended = _ENDS.get(name, ())
        if stack[-1][0] == "p" or stack[-1][0] in ended:
            close(len(stack) - 1)
        label, words = None, set()
        for found in _NAMED.finditer(attributes) if attributes else ():
            value = (found[2] or found[3] or found[4] or "").lower()
            if found[1].lower() == _LABEL:
                label = CONTENT if value == "content" else OTHER
            else:
                words.update(re.findall("[a-z]+", value))
        tree.parents.append(stack[-1][1])
        tree.features.append((f"<{name}>", *sorted(words)))
        tree.labels.append(label)
        linked.append(0)
        sizes.append(0)
        stack.append((name, len(tree.parents) - 1))
        open_[name] += 1
    take(page[at:])
    flush()
    for node, size in enumerate(sizes):
        if size:
            tree.features[node] += ("links" if linked[node] * 2 > size else "words",)
    return tree


@dataclass(frozen=True)
class PageModel:
    """Potentials: ``follow[parent][child]`` between states, and a factor per state for each known feature."""

    follow: tuple[tuple[float, ...], ...]
    speak: dict[str, tuple[float, ...]]

    def marginals(self, tree: _Tree) -> list[list[float]]:
        """Chance of each state for every element, by one pass up and one down the tree."""
        count = len(tree.parents)
        belief = []
        for features in tree.features:
            own = [1.0, 1.0, 1.0]
            for factors in filter(None, map(self.speak.get, features)):
                own = [a * b for a, b in zip(own, factors)]
            belief.append(own)
        belief[0] = [1.0, 0.1, 0.01]
        up: list[tuple[float, ...]] = [()] * count
        for node in range(count - 1, 0, -1):
            b = belief[node]
            top = sum(b)
            belief[node] = b = [x / top for x in b]
            message = tuple(f[0] * b[0] + f[1] * b[1] + f[2] * b[2] for f in self.follow)
            up[node] = message
            above = belief[tree.parents[node]]
            scale = max(message)
            for state in range(3):
                above[state] *= message[state] / scale
            if max(above) < 1e-100:
                above[:] = [x * 1e100 for x in above]
        for node in range(1, count):
            above, message, b = belief[tree.parents[node]], up[node], belief[node]
            rest = [a / m if m else 0.0 for a, m in zip(above, message)]
            b = [b[s] * sum(rest[p] * self.follow[p][s] for p in range(3)) for s in range(3)]
            top = sum(b)
            belief[node] = [x / top for x in b]
        return belief

    def text(self, page: str | None) -> str:
        """The page's content blocks joined by one space."""
        if not page:
            return ""
        tree = parse_page(page)
        belief = self.marginals(tree)
        return " ".join(words for node, words in tree.pieces if belief[node][OTHER] < 0.5)


def fit_page_model(pages: Sequence[str] = LABELLED_PAGES) -> PageModel:
    """Potentials from pages whose elements carry ``data-label`` (``content`` or ``other``, for a whole subtree)."""
    follow = np.array([[30.0, 10, 10], [1e-3, 1, 0.2], [1e-3, 1e-3, 1]])
    counts: dict[str, np.ndarray] = {}
    totals = np.full(3, 1.0)
    for page in pages:
        tree = parse_page(page)
        states = [MIXED]
        for node in range(1, len(tree.parents)):
            above = states[tree.parents[node]]
            label = tree.labels[node]
            states.append(label if label is not None else above)
            follow[above, states[node]] += 1
            totals[states[node]] += 1
            for feature in tree.features[node]:
                counts.setdefault(feature, np.full(3, 0.02))[states[node]] += 1
    follow /= follow.sum(1, keepdims=True)
    shares = {feature: seen / totals for feature, seen in counts.items()}
    return PageModel(tuple(map(tuple, follow.tolist())),
                     {feature: tuple((x / x.max()).tolist()) for feature, x in shares.items()})


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``page_id, url, text`` for every page: its article without the surroundings.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by
    one space in page order. ``pages`` has ``page_id``, ``url`` and ``html``; a null or empty page has an empty text.
    """
    model = model or fit_page_model()
    chosen = pages.select("page_id", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return chosen.mapInArrow(run, f"page_id {chosen.schema[0].dataType.simpleString()}, url string, text string")
