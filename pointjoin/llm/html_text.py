"""Main text of web pages from the ratios of their tag paths.

A block of text hangs at a path of tags from the root.  Article text sits on
few paths with long, punctuated blocks, while menus and adverts sit on paths
with many short ones, mostly links.  Per page, text length, punctuation and links
are summed over every root-to-leaf path and fused into one ratio, lowered where
class names speak of surroundings such as a sidebar.  All blocks of the article
but lists of links get the best ratio, so that its headings and short paragraphs
stay: the article is what the page marks as such, or else the section that holds
most of the weight, with its headings and sibling sections.  Scores are smoothed
along the page and compared with a threshold.  Where the page marks its article,
nothing outside counts, be it comments or adverts of any name.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pointjoin.sources.tables import read_table

#: A block counts as article from this share of the best block's score.
THRESHOLD = 0.6
#: The elements by which a page marks its article count if they hold this share of its weight.
MARKED = 0.1
#: Article elements within the main part hold its text if they have this share of its weight.
MAIN_ARTICLE = 0.2
#: A path with a few short blocks is a list of links if more of its text than this is linked.
LINKED, LINK_CHARS = 0.8, 80
#: Weight of what stands in elements named after an article's surroundings.
BESIDE = 0.01

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|\Z)", re.S)
_MARK = re.compile(r"""(?:^|\s)(id|class|role|hidden|aria-hidden|itemprop|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_NAME = re.compile(r"""\b(?:class|id)\s*=\s*["']?\s*([^\s"'>]+)""", re.I)
_SPACES = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[.,;:!?。，、！？؟]")

#: Elements whose content is no text of the page.
RAW = frozenset("script style noscript template textarea title iframe svg object canvas annotation annotation-xml select option button".split())
#: Elements that are never part of an article's text.
APART = frozenset("nav footer aside dialog menu head".split()) | RAW
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a block; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr "
    "math semantics mi mn mo ms mtext mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle mspace mpadded".split()
)
#: Words in an element's class, id or role that hint at what surrounds an article; layout wrappers and articles carry them too.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(ads?|adverts?|alert|complementary|consent|gdpr|modal|overlay|advertisement|banner|breadcrumbs?|comments?|contentinfo|cookies?|copyright|disqus|footer|masthead|"
    r"menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|respond|search|share|sharing|sidebar|"
    r"signup|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_\d-])", re.I)
#: Names of elements whose articles are comments or teasers of other pages.
FURTHER = re.compile(r"(?:^|\s)(comments?|related)(?:$|[\s_-])", re.I)
_CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav "
    "ol p pre section table ul".split()
)
_CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = frozenset("ul ol dl table article section div body main aside nav footer header blockquote".split())


@dataclass(slots=True, eq=False)
class _Named:
    """An element named after an article's surroundings, and what it turns out to hold."""

    depth: int  # open elements, itself included
    level: int  # block elements on its path
    in_article: bool
    further: bool
    holds_article: bool = False
    holds_blocks: bool = False
    chars: int = 0

    def surrounds(self, page_chars: int, has_article: bool) -> bool:
        """Whether it is no part or wrapper of the article: it holds none, nor most of the page's text.

        Where an article stands elsewhere, comments and single adverts may be longer than it.
        """
        if self.holds_article:
            return False
        if 2 * self.chars <= page_chars:
            return True
        return has_article and (self.further or not (self.in_article or self.holds_blocks))


def _set_apart(tag: str, attributes: str, within: list[str]) -> bool:
    """Whether an element is hidden or never part of an article."""
    if tag in APART or (tag == "header" and not {"article", "main"} & set(within)):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, value in _MARK.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
    return False


def _surroundings_name(tag: str, attributes: str) -> str | None:
    """The class, id or role that hints at surroundings, if the element has one."""
    if tag == "form":
        return tag
    if attributes and tag not in ("html", "body", "main"):
        for name, value in _MARK.findall(attributes):
            value = re.sub(r"([a-z])([A-Z])", r"\1-\2", value.strip("\"'"))
            if name.lower() in ("id", "class", "role") and SURROUNDINGS.search(value):
                return value
    return None


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str, bool, int]]:
    """Blocks of visible text in page order: (path of block elements, text, whether it stands in an article's surroundings, linked characters).

    Elements left open are closed where the next one of their kind begins; a
    page cut off in the middle ends there.
    """
    blocks: list[tuple[tuple[str, ...], str, list[tuple[_Named, ...]], int]] = []
    open_tags: list[str] = []
    path: list[str] = []
    pending: list[str] = []
    named: tuple[_Named, ...] = ()  # open elements named after surroundings
    within: list[tuple[_Named, ...]] = []  # those around each piece of the pending text
    linked = 0  # characters of the pending text inside links
    apart = 0  # depth at which a part that is no article text began
    at, raw_until = 0, 0

    def end_block() -> None:
        nonlocal linked
        if pending:
            text = _SPACES.sub(" ", html.unescape("".join(pending))).strip()
            if text:
                blocks.append((tuple(path), text, within.copy(), linked))
            pending.clear()
            within.clear()
            linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pending.append(text)
        size = len(text.strip())
        if size:
            linked += size if "a" in open_tags[-3:] else 0
            within.append(named)
            for element in named:
                element.chars += size
                element.holds_blocks |= len(path) > element.level

    def close(depth: int) -> None:
        nonlocal apart, named
        for _ in range(len(open_tags) - depth):
            tag = open_tags.pop()
            if tag not in INLINE:
                end_block()
                path.pop()
        if apart and len(open_tags) < apart:
            apart = 0
        while named and len(open_tags) < named[-1].depth:
            named = named[:-1]

    for token in _TOKEN.finditer(page):
        begin = token.start()
        if begin < raw_until:
            continue
        if not apart and begin > at:
            add(page[at:begin])
        at = token.end()
        closing, tag, attributes = token.group(1), (token.group(2) or "").lower(), token.group(3)
        if not tag:
            continue
        if closing:
            if tag in open_tags:
                close(len(open_tags) - 1 - open_tags[::-1].index(tag))
            continue
        if tag in VOID:
            if not apart:
                if tag != "wbr":
                    pending.append(" ")
                if tag == "hr":
                    end_block()
            continue
        if tag in _CLOSES_P and "p" in open_tags:
            close(len(open_tags) - 1 - open_tags[::-1].index("p"))
        if tag in _CLOSED_BY_NEXT:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth] in _CLOSED_BY_NEXT[tag]:
                    close(depth)
                    break
                if open_tags[depth] in _SCOPES:
                    break
        if tag not in INLINE:
            end_block()
            name = _NAME.search(attributes)
            path.append(f"{tag}.{name.group(1)}" if name else tag)
        open_tags.append(tag)
        if not apart and _set_apart(tag, attributes, open_tags):
            end_block()
            apart = len(open_tags)
        if not apart:
            hint = _surroundings_name(tag, attributes)
            if hint:
                named += (_Named(len(open_tags), len(path), _in_article(path[:-1]), bool(FURTHER.search(hint))),)
            if tag in ("article", "main"):
                for element in reversed(named):
                    if element.further and tag == "article":
                        break
                    element.holds_article = True
        if tag in RAW:
            ending = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = raw_until = ending.end() if ending else len(page)
            close(len(open_tags) - 1)
    if not apart and at < len(page):
        add(page[at:])
    end_block()
    page_chars = sum(len(text) for _, text, _, _ in blocks)
    has_article = any(_in_article(path) and not any(e.further for around in pieces for e in around) for path, _, pieces, _ in blocks)
    return [
        (path, text, all(any(e.surrounds(page_chars, has_article) for e in around) for around in pieces), links)
        for path, text, pieces, links in blocks
    ]


def main_text(page: str | None) -> str:
    """Text of the article, its blocks joined by an empty line; empty if the page has none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    sums: dict[tuple[tuple[str, ...], bool], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for path, text, beside, links in blocks:
        total = sums[path, beside]
        for k, value in enumerate((1, len(text), len(_PUNCTUATION.findall(text)), min(links, len(text)))):
            total[k] += value
    ratio = {
        key: chars / n * (1 + marks / n) * (1 - links / (chars + 1)) * (BESIDE if key[1] else 1)
        for key, (n, chars, marks, links) in sums.items()
    }
    weight = {key: sums[key][1] * ratio[key] for key in sums}
    marked = sum(w for (path, _), w in weight.items() if _in_article(path)) > MARKED * sum(weight.values())
    if marked:  # comments and adverts elsewhere, however long, are no article
        blocks = [block for block in blocks if _in_article(block[0])]
    weights: dict[tuple[str, ...], float] = defaultdict(float)
    for path, beside in {(path, beside) for path, _, beside, _ in blocks}:
        weights[path] += weight[path, beside]
    best = max(ratio[path, beside] for path, _, beside, _ in blocks)
    dense = {path for (path, beside), r in ratio.items() if not beside and math.log1p(r) >= THRESHOLD * math.log1p(best)}
    part = _article_parts([path for path, _, _, _ in blocks], weights, dense, marked)
    lists = {
        key for key, (n, chars, _, links) in sums.items()
        if n > 2 and links > LINKED * chars and chars < n * LINK_CHARS and not _heading_level(key[0])
    }
    scores = [
        math.log1p(best if inside and not beside and (path, beside) not in lists else ratio[path, beside])
        for (path, _, beside, _), inside in zip(blocks, part, strict=True)
    ]
    # What is no part of a marked article must not pull its neighbouring blocks down, nor be pulled up by them.
    own = [k for k, (path, _, beside, _) in enumerate(blocks) if not beside and (path, beside) not in lists and (part[k] or not marked)]
    smooth = scores.copy()
    for before, k, after in zip([*own[:1], *own], own, [*own[1:], *own[-1:]], strict=False):
        smooth[k] = (scores[before] + 2 * scores[k] + scores[after]) / 4
    least = THRESHOLD * max(smooth)
    chosen = own if marked else range(len(blocks))
    return "\n\n".join(blocks[k][1] for k in chosen if smooth[k] >= least)


def _article_parts(
    paths: list[tuple[str, ...]], weights: dict[tuple[str, ...], float], dense: set[tuple[str, ...]], marked: bool
) -> list[bool]:
    """Whether each block, given by its path in page order, belongs to the article."""
    core = _heaviest_section(weights)
    if marked:
        if not core or _tag(core[-1]) != "main":
            return [True] * len(paths)
        inside = [path[: len(core)] == core for path in paths]
        articles = [within and any(_tag(step) == "article" for step in path[len(core) :]) for path, within in zip(paths, inside, strict=True)]
        held = sum(weights[path] for path in {path for path, article in zip(paths, articles, strict=True) if article})
        if held <= MAIN_ARTICLE * sum(weights.values()):
            return inside
        # The article elements are no mere teasers of other pages: what comes before the first is its heading, the rest is not its text.
        first = articles.index(True)
        return [article or (within and k < first) for k, (article, within) in enumerate(zip(articles, inside, strict=True))]
    # The headings above the text may stand outside its element: the nearest one, then those of higher levels.
    first = next((k for k, path in enumerate(paths) if path[: len(core)] == core and not _heading_level(path)), 0)
    section, level = core, 7
    for k in range(first, -1, -1):
        if 0 < _heading_level(paths[k]) < level:
            first, level = k, _heading_level(paths[k])
            section = section[: _shared_steps(section, paths[k])]
    siblings = set()
    for path in set(paths):
        k = _shared_steps(section, path)
        if k < len(section) and len(path) > k + 1 and (path in dense or _tag(path[k]) == _tag(section[k]) == "section"):
            siblings.add(path[: k + 1])
    return [
        path[: len(core)] == core or (k >= first and path[: len(section)] == section) or any(path[: len(s)] == s for s in siblings)
        for k, path in enumerate(paths)
    ]


def _heaviest_section(weights: dict[tuple[str, ...], float]) -> tuple[str, ...]:
    """Path that holds most of the page's weight: the outermost article or main element, or else the deepest that is not a single kind of block."""
    section: tuple[str, ...] = ()
    half = sum(weights.values()) / 2
    while not _in_article(section):
        below: dict[tuple[str, ...], float] = defaultdict(float)
        for path, weight in weights.items():
            if len(path) > len(section) + 1 and path[: len(section)] == section:
                below[path[: len(section) + 1]] += weight
        heaviest = max(below, key=below.__getitem__, default=None)
        if heaviest is None or below[heaviest] <= half:
            break
        section = heaviest
    return section


def _tag(step: str) -> str:
    return step.split(".")[0]


def _heading_level(path: tuple[str, ...]) -> int:
    """1 to 6 for a block in h1 to h6, else 0."""
    return next((int(tag[1]) for tag in map(_tag, path) if tag in ("h1", "h2", "h3", "h4", "h5", "h6")), 0)


def _shared_steps(a: tuple[str, ...], b: tuple[str, ...]) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _in_article(path: Sequence[str]) -> bool:
    return any(_tag(step) in ("article", "main") for step in path)


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def extract_text(page: Column) -> Column:
    """Main text of an HTML column; never null."""
    return _main_text(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
