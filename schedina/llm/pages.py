"""Main text of web pages by two passes of rules over their blocks.

A page is cut into blocks at its block-level tags. The first pass judges a
block by itself: blocks inside menus, footers, forms, adverts or comments and
blocks outside articles that are mostly links are boilerplate; long ones with
many function words are text; the rest stay undecided. The second pass gives an
undecided block the label of its nearest decided neighbours. The borders of an
article element count as text there, since all that it holds is presumed to
belong to it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.llm.inputs import read_table
from schedina.sources.storage import ship_package

#: Common function words of English, French, German and Spanish. A page's own frequent short words count as well.
STOP_WORDS = frozenset(
    "the of and to in a is that it for on with as was at by this be are from or an have not "
    "le la les de des du et en un une que qui dans pour sur par au aux est il elle avec ne pas "
    "der die das und von zu den mit ist im für auf ein eine dem nicht sich auch es wird "
    "el los las y del se por con para una su al lo como más pero sus".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead title tr ul".split()
)
BOILERPLATE_TAGS = frozenset("nav footer aside form head menu dialog select button title iframe object svg".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies "
    "reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: words that names of page parts are built with besides, as in ``cookie-banner-wrapper`` but not in ``social-impact``
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box button buttons center col column container content form global google group header "
    "icons inline inner item items layout left link links list main mobile module outer overlay page panel post posts "
    "primary right row secondary section sections signup site slot sticky thread title top unit view wrap wrapper".split()
)
COMMENT_NAMES = frozenset("comment comments replies reply respond".split())
#: their ids are mostly places that links lead to
ANCHORS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: these hold the page or its article; their names tell of the layout, such as ``with-sidebar`` or ``comments-open``
HOLDERS = frozenset("html body main article".split())
#: names of article elements that are comments or teasers, when they stand in an article or in boilerplate
ASIDES = frozenset("ad advert advertisement comment promo promoted related reply sponsored".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LONG, SHORT_WORDS, STOP_DENSITY, LINK_DENSITY = 70, 10, 0.2, 0.35

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Block:
    article: int  # number of the article element that holds it, 0 outside
    boilerplate: bool
    element: bool = False  # whether that is an article element and not just the main part of the page
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _named(attributes: str, words: frozenset[str], but: tuple[str, ...] = ()) -> bool:
    """Whether a class, id or role is made of ``words``, and else of layout words only; attributes in ``but`` don't count."""
    for m in _NAMES.finditer(attributes):
        if m[1].lower() not in but:
            for name in (m[2] or m[3] or m[4] or "").lower().split():
                parts = set(re.findall("[^\\W\\d_]+", name))
                if parts & words and parts <= words | LAYOUT_WORDS:
                    return True
    return False


def _named_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ANCHORS:
        return _named(attributes, BOILERPLATE_NAMES, but=("id",))
    if in_article and tag == "section":
        return _named(attributes, BOILERPLATE_NAMES, but=("id",)) or _named(attributes, COMMENT_NAMES)
    return _named(attributes, BOILERPLATE_NAMES if in_article else BOILERPLATE_NAMES | {"header"})


def blocks(page: str) -> list[Block]:
    """Non-empty blocks of a page in their order."""
    found: list[Block] = []
    now = Block(0, False)
    articles = article = links = 0
    holder = ""  # tag of the last article
    within: list[str] = []  # elements open since, and with, the outermost boilerplate one

    def close() -> None:
        nonlocal now
        now.text = " ".join(html.unescape("".join(now.parts)).split())
        if now.text:
            found.append(now)
        now = Block(article, bool(within), article > 0 and holder == "article")

    def add(text: str) -> None:
        now.parts.append(text)
        if links:
            now.linked += len(text)

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            now.parts.append(" ")
        elif tag == "a":
            links = int(not m["end"])
        elif tag and m["end"]:
            if tag in within:
                del within[len(within) - 1 - within[::-1].index(tag) :]
            elif tag in ("article", "main"):
                article = 0
        elif tag and tag not in VOID:
            inner = tag == "article" and (within or (article and holder == "article"))
            aside = inner and _named(m["attributes"], ASIDES)
            if tag in ("article", "main") and not aside and not {"article", "main"} & set(within):
                within.clear()  # an unclosed menu or advert doesn't swallow the article
                articles += 1
                article, holder = articles, tag
            if within or aside or tag in BOILERPLATE_TAGS or (tag == "header" and not article):
                within.append(tag)
            elif tag not in HOLDERS and _named_boilerplate(tag, m["attributes"], article > 0):
                within.append(tag)
        if tag in BLOCKS or bool(within) != now.boilerplate:
            links = links if tag == "a" else 0
            close()
    add(page[at:])
    close()
    return found


def _words(text: str) -> list[str]:
    return [w.strip(".,;:!?\"'()[]*#$%&|") for w in text.lower().split()]


def function_words(found: list[Block]) -> frozenset[str]:
    """The stop words, and words of up to three letters that the page's unlinked text repeats, in whatever language."""
    short = Counter(w for b in found if not (b.boilerplate or b.linked) for w in _words(b.text) if len(w) <= 3 and w.isalpha())
    return STOP_WORDS | {w for w, n in short.items() if n > 1}


def judge(block: Block, stop_words: frozenset[str] = STOP_WORDS) -> bool | None:
    """Text (True), boilerplate (False) or undecided, from the block alone.

    Text without spaces between words is told by the full stops of its script.
    """
    size = len(block.text)
    if block.boilerplate:
        return False
    if block.linked > LINK_DENSITY * size:
        return None if block.element else False  # an article may have linked headings and lists of references
    if size < LONG:
        return None
    words = _words(block.text)
    dense = sum(w in stop_words for w in words) >= STOP_DENSITY * len(words)
    if (len(words) >= SHORT_WORDS and dense) or "\u3002" in block.text:
        return True
    return None


def main_text(page: str | None) -> str:
    """The page's article: its text blocks joined by an empty line; empty if there is none."""
    found = blocks(page or "")
    stop_words = function_words(found)
    first = [judge(b, stop_words) for b in found]
    kept = []
    for way in (1, -1):  # the nearest decided neighbour on each side; boilerplate areas aren't neighbours
        label, article, labels = False, 0, []
        for b, own in zip(found[::way], first[::way]):
            if b.article != article:
                label, article = b.article > 0, b.article
            if own is not None and not b.boilerplate:
                label = own if not (b.article and not own) else label
            labels.append(label)
        kept.append(labels[::way])
    text = [b.text for b, own, before, after in zip(found, first, *kept) if own or (own is None and (before or after))]
    return "\n\n".join(text)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``, from the whole ``html``.

    Null and empty pages, and pages of boilerplate only, have an empty text.
    Each row is handled by itself: repeated rows stay, and null ids and urls are
    passed on. Other columns are ignored.
    """
    ship_package()

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="html").assign(text=[main_text(page) for page in batch["html"]])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInPandas(extracted, rows.drop("html").schema.add("text", "string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page and its length."""
    texts = extract_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
