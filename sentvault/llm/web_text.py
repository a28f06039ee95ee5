"""Main text of web pages by two passes over their blocks.

A page is cut into blocks of text at its block-level tags.  The first pass decides
the clear cases: blocks inside menus, footers, forms, adverts, notices, comments
and the like are furniture, and so are blocks that are mostly links; long blocks
rich in function words are content, also where only the name of an outer container
speaks against them.  The second pass gives each block left
undecided, such as a heading, a caption or a table row, the label of the nearest
decided block of its article (of the page where the article has none).  An article
without any decided block is content.

Null and empty pages have no text.  Malformed markup is read as far as it goes.  Pages
of any length are read whole; a task holds one at a time.  Repeated rows and null ids
each give a row; an empty table gives none; further columns are ignored.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words: English, French, German, Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their
    they this to was we were which who will with would you
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour
    qu que qui sa se ses son sont sur un une vous
    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat im ich ist mit nach
    nicht noch nur oder sich sie sind so über um und von vor war werden wie wird zu zum zur
    al como con de del el ella en entre es esta este fue ha la las le lo los más no o para pero por que se si sin sobre su
    sus también un una y ya
    """.split()
)

#: Elements whose text is never part of an article.
FURNITURE_TAGS = frozenset("nav header footer aside form button select dialog menu noscript label".split())
#: Class, id and role names of such parts; names made of several of these words count too.
FURNITURE_NAMES = frozenset(
    """
    ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    header menu modal nav navbar navigation newsletter notice popup promo promotion related replies reply share sharing
    sidebar social sponsor sponsored subscribe toolbar widget
    """.split()
)
BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav noscript ol option p pre section
    select summary table tbody td tfoot th thead tr ul
    """.split()
)
#: Elements that are looked up again when they close.
_CONTAINERS = BLOCK_TAGS - frozenset("p li dt dd tr td th thead tbody tfoot option hr h1 h2 h3 h4 h5 h6 html body".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|textarea|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<svg\b(?:[^>]*[^>/])?>.*?(?:</svg\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NOT_SHOWN = re.compile(r"(?<![\w-])display\s*:\s*none\b", re.I)
_WORD = re.compile(r"[^\W\d_]+")

LONG = 80
DENSE, LINKED = 0.2, 0.4
#: What containers say of a block: nothing; an outer one has a furniture name; its own has; one is furniture by its tag or hidden.
PLAIN, OUTER, NAMED, SURE = range(4)


def blocks(html: str) -> list[tuple[str, int, int, int]]:
    """(text, characters inside links, PLAIN to SURE, number of its article or 0) of each block with text."""
    out: list[tuple[str, int, int, int]] = []
    open_tags: list[tuple[str, int, int]] = []
    texts: list[str] = []
    furniture, article, articles, in_link, linked, at = PLAIN, 0, 0, False, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(references.unescape("".join(texts)).split())
        if text:
            out.append((text, linked, furniture, article))
        texts.clear()
        linked = 0

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            texts.append(html[at : m.start()])
            if in_link:
                linked += m.start() - at
        at = m.end()
        tag = m[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not m[2]
        elif tag == "br":
            texts.append(" ")
        elif tag in BLOCK_TAGS:
            close()
            if tag not in _CONTAINERS:
                continue
            if m[2]:
                if any(t == tag for t, _, _ in open_tags):
                    while True:
                        name, furniture, article = open_tags.pop()
                        if name == tag:
                            break
            else:
                open_tags.append((tag, furniture, article))
                if tag in ("article", "main"):
                    articles += 1
                    article = articles
                own = SURE if tag in FURNITURE_TAGS else _furniture(m[4])
                furniture = SURE if furniture == SURE else own or min(furniture, OUTER)
    texts.append(html[at:])
    close()
    return out


def _furniture(attributes: str) -> int:
    """SURE for hidden elements, NAMED for those with a furniture name, else PLAIN."""
    if not attributes or attributes.isspace():
        return PLAIN
    found = PLAIN
    for m in _ATTRIBUTE.finditer(attributes):
        key, value = m[1].lower(), (m[2] or "").strip("\"'")
        if key == "hidden" or key == "style" and _NOT_SHOWN.search(value):
            return SURE
        if key in ("class", "id", "role") and any(FURNITURE_NAMES.issuperset(re.findall("[a-z]+", name) or " ") for name in value.lower().split()):
            found = NAMED
    return found


def _first_pass(text: str, linked: int, furniture: int) -> bool | None:
    """True for content, False for furniture, None where the block alone does not tell."""
    if furniture > OUTER or linked > LINKED * len(text):
        return False
    unclear = False if furniture else None
    if len(text) < LONG:
        return unclear
    words = _WORD.findall(text.lower())
    return True if sum(w in STOP_WORDS for w in words) >= DENSE * max(len(words), 1) else unclear


def _nearest(labels: list[bool | None]) -> list[bool | None]:
    """Each entry, or the nearest that is not None; of two as near, the earlier."""
    before, out = None, []
    for i, x in enumerate(labels):
        before = i if x is not None else before
        out.append(before)
    after = None
    for i in range(len(labels) - 1, -1, -1):
        after = i if labels[i] is not None else after
        if out[i] is None or after is not None and after - i < i - out[i]:
            out[i] = after
    return [None if i is None else labels[i] for i in out]


def main_text(html: str | None) -> str:
    """The text of the page's content blocks in page order, joined by spaces."""
    found = blocks(html or "")
    labels = [_first_pass(*b[:3]) for b in found]
    on_page = _nearest(labels)
    for article in {b[3] for b in found}:
        # Furniture does not speak for the article around it.
        own = [i for i, b in enumerate(found) if b[3] == article and not (article and labels[i] is False)]
        for i, label in zip(own, _nearest([labels[i] for i in own])):
            labels[i] = label if label is not None else bool(article) or on_page[i] is not False
    return " ".join(b[0] for b, keep in zip(found, labels) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h.as_py()) for h in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
