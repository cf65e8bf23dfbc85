"""Main text of web pages by tag-path ratios.

Each run of text belongs to a path of tags from the root.  Text on one path of a page is of one kind, so
lengths and punctuation are added up per path: an article's paragraphs hold long, punctuated text, menus
and labels do not.  The two figures, each divided by the number of runs on the path and smoothed with the
paths beside it, are multiplied; paths above a threshold are content.  Names such as
"sidebar" lower the score of what they mark, unless that is most of the page.  The main text is that of
the smallest element which holds all content, so that headings and short paragraphs inside stay.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandlens.llm.text import map_batches, with_column_names

# A quote opens a value only right behind "=".  What lacks its end goes on to the end of the page, so that no
# part of a page is searched for ends twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?>=\s*+\"[^\"]*\"|=\s*+'[^']*'|[^>])*+)(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that never hold an article's own text.
OUTSIDE = set("head nav footer aside button select menu dialog object".split())
PAGE = {"", "html", "body"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Words of class, id and role that mark page furniture, notices, adverts and reader comments.
FURNITURE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice popup modal overlay newsletter subscribe subscription signup login sidebar aside widget nav navbar "
    "navigation menu breadcrumb breadcrumbs footer copyright share sharing social related recommended comment comments "
    "disqus replies respond header hidden search toolbar pagination pager skip".split()
)
COMMENTS = set("comment comments disqus replies respond".split())
# A longer run of text is no better a sign of an article.
LONG_RUN, MANY_MARKS = 200, 4
PENALTY = 0.02
# Elements nested deeper than this count as part of the one at this depth; their text stays.
DEEPEST = 128
# An end tag that pages leave out: opening one of these closes an open element of the group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("ul ol dl table article section main div body blockquote".split())
PUNCTUATION = re.compile(r"[.,;:!?。，、！？；]")


@dataclass
class Element:
    tag: str
    label: str
    parent: Element | None
    dropped: bool
    link: bool
    article: bool
    furniture: bool = False  # named like page furniture; what it holds can still be the article
    comments: bool = False
    depth: int = 0
    shown: Element | None = None  # the element that stands for one nested too deeply

    @property
    def chain(self) -> list[Element]:
        """The element and all around it, innermost first."""
        at, found = self.shown or self, []
        while at:
            found.append(at)
            at = at.parent
        return found

    @property
    def path(self) -> tuple[str, ...]:
        return tuple([at.label for at in self.chain])


def open_element(tag: str, attributes: str, parent: Element) -> Element:
    """The element that a start tag opens, and whether its text can be part of an article."""
    found = {k.lower(): v.strip("\"' ") for k, v in ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    names = " ".join(found.get(k, "") for k in ("class", "id", "role")).lower()
    marks = set(re.split(r"[^a-z]+", names))
    article = parent.article or tag in ("article", "main")
    whole = tag in PAGE or tag == "main"  # its names tell of the page's layout
    dropped = parent.dropped or tag in OUTSIDE or (
        tag not in PAGE
        and (
            "hidden" in found
            or found.get("aria-hidden") == "true"
            or "display:none" in found.get("style", "").replace(" ", "")
        )
    )
    words = marks & FURNITURE - ({"header"} if article else set())
    furniture = not whole and (bool(words) or tag == "form" or (tag == "header" and not article))
    around = (parent.shown or parent) if parent.depth >= DEEPEST else None
    label = tag + ("." + ".".join(sorted(marks - {""})) if marks - {""} else "")
    return Element(tag, label, parent, dropped, parent.link or tag == "a", article, furniture, bool(marks & COMMENTS), parent.depth + 1, around)


def text_blocks(html: str) -> tuple[Element, list[tuple[Element, str, int]]]:
    """The root, and in page order each block's element, text and letters inside links; spaces don't count."""
    root = Element("", "", None, False, False, False)
    here, blocks, parts, linked, owner = root, [], [], [], root
    open_tags: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((owner, text, len("".join(unescape("".join(linked)).split()))))
        parts, linked = [], []

    def add(text: str) -> None:
        nonlocal owner
        if text and not here.dropped:
            if not parts:
                owner = here
                while owner.tag in INLINE and owner.parent:
                    owner = owner.parent
            parts.append(text)
            if here.link:
                linked.append(text)

    def leave(tags: set[str], scopes: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless an element of ``scopes`` is in between."""
        nonlocal here
        if not any(open_tags[t] for t in tags):
            return
        at = here
        while at.parent and at.tag not in tags:
            if at.tag in scopes:
                return
            at = at.parent
        while here is not at.parent:
            open_tags[here.tag] -= 1
            here = here.parent

    done = 0
    for token in TOKEN.finditer(html):
        add(html[done : token.start()])
        done = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        if tag not in INLINE:
            close_block()
        if token[2]:
            leave({tag}, SCOPES if tag in INLINE or tag in ("p", "li") else set())
            continue
        if tag not in INLINE:
            leave({"p"}, SCOPES)
        if tag in CLOSES:
            leave(CLOSES[tag], SCOPES)
        if tag not in VOID and not token[4].endswith("/"):
            here = open_element(tag, token[4], here)
            open_tags[tag] += 1
    add(html[done:])
    close_block()
    return root, blocks


def own_letters(text: str, linked: int) -> int:
    """Letters of a block outside links."""
    return max(0, len(text) - text.count(" ") - linked)


def path_scores(blocks: list[tuple[Element, str, int]]) -> list[float]:
    """Fused, smoothed ratio of each block's path."""
    length, marks, count, order = defaultdict(int), defaultdict(int), defaultdict(int), []
    for element, text, linked in blocks:
        path = element.path
        order.append(path)
        length[path] += min(LONG_RUN, own_letters(text, linked))
        # One more, since some texts have no punctuation at all.
        marks[path] += 1 + min(MANY_MARKS, len(PUNCTUATION.findall(text))) * (2 * linked < len(text))
        count[path] += 1
    ratio = [(length[p] / count[p], marks[p] / count[p]) for p in order]
    near = [ratio[max(0, i - 1) : i + 2] for i in range(len(ratio))]
    return [
        (x[0] / 2 + sum(n[0] for n in around) / len(around) / 2) * (x[1] / 2 + sum(n[1] for n in around) / len(around) / 2)
        for x, around in zip(ratio, near)
    ]


def in_furniture(chains: list[list[Element]], sizes: list[int]) -> list[bool]:
    """Whether each block is page furniture by the names of the elements around it.

    A name does not count on an element that holds more text than all that is not furniture, as long as no
    other element is the page's article.  Reader comments must hold ten times as much.
    """
    inside: dict[int, int] = defaultdict(int)
    for chain, n in zip(chains, sizes):
        for at in chain:
            inside[id(at)] += n
    while True:
        outermost = [next((at for at in reversed(chain) if at.furniture), None) for chain in chains]
        plain = [(chain, n) for chain, n, at in zip(chains, sizes, outermost) if not at]
        rest = sum(n for _, n in plain)
        named = {id(at): at for at in outermost if at and inside[id(at)] > rest * (10 if at.comments else 1)}
        if not named:
            break
        most = max(named.values(), key=lambda at: (not at.comments, inside[id(at)]))
        around = {id(at) for at in most.chain}
        if any(n and at.tag in ("article", "main") and id(at) not in around for chain, n in plain for at in chain):
            break
        most.furniture = False
    return [at is not None for at in outermost]


def main_text(html: str | None, threshold: float = 0.1) -> str:
    """The page's main text, its blocks joined by empty lines; empty if there is none.

    Content paths score at least ``threshold`` times the mean score of the page's text, by character.
    """
    _, blocks = text_blocks(html or "")
    if not blocks:
        return ""
    chains = [element.chain for element, _, _ in blocks]
    sizes = [own_letters(text, linked) for _, text, linked in blocks]
    furniture = in_furniture(chains, sizes)
    scores = path_scores(blocks)
    plain = [(s, n) for s, n, f in zip(scores, sizes, furniture) if not f]
    least = threshold * sum(s * n for s, n in plain) / max(1, sum(n for _, n in plain))
    content = [n > 0 and s * (PENALTY if f else 1) >= least for s, n, f in zip(scores, sizes, furniture)]
    places = [i for i, c in enumerate(content) if c]
    if not places:
        return ""
    shared = set.intersection(*[{id(at) for at in chains[i]} for i in places])
    around = [at for at in chains[places[0]] if id(at) in shared]
    best = next((at for at in around if at.tag == "article"), None) or next(
        at for at in around if at.tag not in ("p", "li", "td")
    )
    first, last = places[0], places[-1]
    if best.tag not in PAGE:
        held = [i for i, chain in enumerate(chains) if any(at is best for at in chain)]
        first, last = held[0], held[-1]
    while first and blocks[first - 1][0].tag in HEADINGS and not furniture[first - 1]:
        first -= 1
    return "\n\n".join(blocks[i][1] for i in range(first, last + 1) if content[i] or not furniture[i])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns ``page_id``,
    ``url`` and ``text``; a page that is null, empty or without an article has an empty text.  Repeated rows
    stay repeated, and pages of any length and depth are read whole.
    """
    pages = with_column_names(pages, {c: F.col(c) for c in ("page_id", "url", "html")})

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = pa.array([main_text(h) for h in batch.column("html").to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_batches(pages, run, f"page_id {kind}, url string, text string")
