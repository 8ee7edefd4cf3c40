"""Main text of web pages by two passes of block rules.

The first pass decides blocks by stop-word density, length and link density;
the second lets short, undecided blocks take the label of the nearest decided
neighbour, so a headline follows its article and a menu entry its menu.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.tables import read_columns, small_batches

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about after all also an and are as at be been but by can for from had has have he her his how if
in into is it its more not of on one or our out she so than that the their them then there these
they this to up was we were what when which who will with would you your
aber als am an auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen
einer er es für haben hat ich ihr im in ist mit nach nicht noch nur oder sein sich sie sind so über
um und von vor war wenn werden wie wir wird zu zum zur
au aux avec ce ces cette comme dans de des du elle en est et eux il ils je la le les leur lui mais
ne nous ou où par pas plus pour qu que qui sa sans se ses son sont sur un une vous y
al como con cuando de del desde el ella en entre era es esta este fue ha hay la las lo los más me mi
muy no nos o para pero por porque que se ser si sin sobre son su sus también un una y ya
""".split())

#: Elements whose text never belongs to an article.
SIDE_TAGS = frozenset("nav header footer aside form button select noscript template menu dialog "
                      "iframe object svg canvas".split())
#: Words in a class, id or role that mark an element as page furniture.
SIDE_NAMES = frozenset("""
ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments
complementary contentinfo cookie cookies consent disqus dialog disclaimer footer header masthead menu
modal nav navbar navigation newsletter notice notices pagination popup promo promotion recommended
related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar
widget
""".split())
MAIN_TAGS = frozenset(["article", "main"])
#: A class that a page's outermost layout element has beside others.
WHOLE_PAGE = "page"
INLINE_TAGS = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def _closes(starts: str, ends: str, within: str) -> dict[str, tuple[list[str], list[str]]]:
    return {tag: (ends.split(), within.split()) for tag in starts.split()}


#: Start tags that end open elements whose own end tag may be left out, and
#: the elements that such an end does not reach beyond.
IMPLIED_ENDS = {
    **_closes("address article aside blockquote center details dialog dir div dl fieldset figcaption "
              "figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre search section "
              "summary table ul", "p", "button caption object table td template th"),
    **_closes("li", "li", "dir menu ol table template ul"),
    **_closes("dt dd", "dt dd", "dl table template"),
    **_closes("td th", "td th caption", "table template tr"),
    **_closes("tr", "tr td th caption", "table template"),
    **_closes("thead tbody tfoot", "thead tbody tfoot tr td th caption", "table template"),
    **_closes("option", "option", "datalist select"),
    **_closes("optgroup", "optgroup option", "select"),
}

SHORT_CHARS = 80
MAX_LINK_DENSITY = 0.4
MIN_STOP_DENSITY = 0.15

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)"
    r"(?P<attrs>[^>\"']*+(?:\"[^\"]*\"[^>\"']*+|'[^']*'[^>\"']*+)*+)>"
    r"|</?[a-z!?/][^>]*>", re.S | re.I)
_NO_TAG = re.compile("<(?!!--)")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: What a name says about other elements: "with-sidebar" is no sidebar.
_ABOUT_OTHERS = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_]\S*")
_WORD = re.compile(r"[^\W\d_]+")

#: Whether text is page furniture: an article in an element that only a class
#: or id marks is an article all the same, one in a SIDE_TAGS element is not.
NOT_SIDE, SIDE_BY_NAME, SIDE = range(3)


def _tokens(page: str) -> Iterator[re.Match]:
    """Tags, comments and elements without markup inside. After the last > no
    tag can end, so none is looked for there."""
    end = page.rfind(">") + 1
    return _TOKEN.finditer(page[:end] + _NO_TAG.sub(" ", page[end:]))


@dataclass
class Block:
    """Text between two block-level tags."""
    text: str
    link_chars: int
    side: bool
    main: bool


def _side(tag: str, attrs: str, main: bool, forms: bool) -> int:
    """What an element's tag, class, id and role say about its text."""
    if tag in ("html", "body") or tag == "form" and not forms:
        return NOT_SIDE
    if tag in SIDE_TAGS and not (tag == "header" and main):
        return SIDE
    found = NOT_SIDE
    for kind, *values in _NAMES.findall(attrs) if "=" in attrs else ():
        value = _ABOUT_OTHERS.sub("", "".join(values).lower())
        names = set(re.split(r"[^a-z]+", value))
        if main:  # the header of an article holds its headline
            names.discard("header")
        if not SIDE_NAMES.isdisjoint(names) and WHOLE_PAGE not in value.split():
            found = max(found, SIDE if kind.lower() == "role" else SIDE_BY_NAME)
    # the main element holds the content, whatever its layout is called
    return NOT_SIDE if tag == "main" and found == SIDE_BY_NAME else found


def blocks(page: str, forms: bool = True) -> list[Block]:
    """Blocks of a page in order. Tags may be unclosed or unbalanced.
    ``forms`` tells whether forms are page furniture."""
    out: list[Block] = []
    open_tags: list[tuple[str, int, bool]] = []  # tag; side and main as they were before it
    places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag in open_tags
    parts: list[str] = []
    link_chars = links = 0
    side, main = NOT_SIDE, False

    def flush() -> None:
        nonlocal link_chars
        if text := " ".join("".join(parts).split()):
            out.append(Block(text, link_chars, side != NOT_SIDE, main))
        parts.clear()
        link_chars = 0

    def add(piece: str) -> None:
        nonlocal link_chars
        if piece:
            text = unescape(piece)
            parts.append(text)
            if links:
                link_chars += len("".join(text.split()))

    def last(tags: list[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=-1)

    def close(place: int) -> None:
        """End the open element at a place and all that it contains."""
        nonlocal side, main
        _, side, main = open_tags[place]
        while len(open_tags) > place:
            places[open_tags.pop()[0]].pop()

    at = 0
    for token in _tokens(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = int(not token["close"])
        if tag not in INLINE_TAGS:
            flush()
            links = 0
        if not token["close"] and tag in IMPLIED_ENDS:
            ends, within = IMPLIED_ENDS[tag]
            bound = last(within)
            if ended := [places[t][-1] for t in ends if places[t] and places[t][-1] > bound]:
                close(min(ended))
        if tag in VOID_TAGS:
            continue
        if not token["close"]:
            attrs = token["attrs"] or ""
            own = _side(tag, attrs, main, forms)
            if own > side or tag not in INLINE_TAGS:
                if tag in INLINE_TAGS:
                    flush()
                if not attrs.endswith("/"):
                    # an article in another one is a comment on it or a teaser
                    fresh = side == SIDE_BY_NAME and (tag == "main" or tag == "article" and not places[tag])
                    places[tag].append(len(open_tags))
                    open_tags.append((tag, side, main))
                    side, main = own if fresh else max(side, own), main or tag in MAIN_TAGS
        elif places[tag]:
            if tag in INLINE_TAGS:
                flush()
            close(places[tag][-1])
    add(page[at:])
    flush()
    return out


def _stop_density(block: Block) -> float:
    words = _WORD.findall(block.text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def _first_labels(found: list[Block]) -> list[bool | None]:
    """True: article; False: furniture; None: left to the neighbours. Where no
    long block has stop words, the page's language is not among those listed,
    and length and link density decide alone."""
    labels: list[bool | None] = [
        False if b.side or b.link_chars > MAX_LINK_DENSITY * len(b.text) else None for b in found]
    long = {i: _stop_density(b) for i, b in enumerate(found)
            if labels[i] is None and len(b.text) >= SHORT_CHARS}
    unknown = max(long.values(), default=0.0) < MIN_STOP_DENSITY / 3
    for i, density in long.items():
        if unknown or density >= MIN_STOP_DENSITY or found[i].main:
            labels[i] = True
    return labels


def main_text(page: str) -> str:
    """The article of a page, its blocks joined by one space."""
    found = blocks(page)
    labels = _first_labels(found)
    if True not in labels and "<form" in page.lower():
        # some servers put the whole page into one form
        inside = blocks(page, forms=False)
        if True in (other := _first_labels(inside)):
            found, labels = inside, other
    # positions of the nearest decided blocks on both sides, in one pass each
    before, after = [None] * len(found), [None] * len(found)
    last = None
    for i, label in enumerate(labels):
        before[i] = last = i if label is not None else last
    last = None
    for i in range(len(found) - 1, -1, -1):
        after[i] = last = i if labels[i] is not None else last
    any_main = any(b.main for b in found)

    def keep(i: int) -> bool:
        if labels[i] is not None:
            return labels[i]
        near = [j for j in (after[i], before[i])
                if j is not None and found[j].main == found[i].main and not found[j].side]
        if near:  # the following block wins a tie: a headline belongs to what it heads
            return labels[min(near, key=lambda j: abs(j - i))]
        return found[i].main or not any_main

    return " ".join(b.text for i, b in enumerate(found) if keep(i))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every row of ``pages``
    (page_id, url, html; other columns are ignored). A null or empty page,
    or one without an article, gives an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [main_text(page or "") for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"],
                                              "text": pa.array(texts, pa.string())})

    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page, with its length in characters."""
    pages = read_columns(spark, root, "pages", "page_id bigint, url string, html string")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
