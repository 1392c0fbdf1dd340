"""Main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags. The first pass decides each
block by itself: by the role that its markup declares (navigation, footer,
advert, comments, article ...), else by link density, length and the density of
stop words. Short or middling blocks stay undecided, and so do those without stop
words on a page in a language that the list doesn't cover. Undecided blocks in a row
are then judged together, so paragraphs of any length can make an article. The
second pass gives the others the label of the nearest decided neighbour.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from has have in is it not of on or that the this to was were will with
    au aux avec ce ces dans de des du elle en est et il la le les ne par pas pour que qui sur un une
    als auch auf aus das dem den der die ein eine er für ist mit nicht sich sie und von wie zu
    al como con del el ella es esta las lo los más no o para pero por se su sus una y
""".split())

# Elements that never hold text of the page, and those that never hold its main text.
SILENT = frozenset("script style head noscript template iframe object svg canvas".split())
ASIDE = frozenset("nav footer aside form button select textarea dialog menu".split())
# All that can stand in a head; anything else ends one that is still open.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
# Class, id and role names of parts of the page other than its article. "has-sidebar" is a page that has one.
_ROLE = re.compile(
    r"(?:^|\s)(?!(?:has|with|no|is|without)[_-])(?:[^\s_-]+[_-])*(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|"
    r"consent|gdpr|notices?|popup|modal|newsletter|subscri\w*|sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|"
    r"footer|header|masthead|share|sharing|social|related|recommend\w*|widget|login|signup|search|complementary|"
    r"contentinfo|toolbar|pagination)(?:$|[\s_-])", re.I)
_HEADER = re.compile(r"(?:^|[\s_-])(?:header|masthead|banner)(?:$|[\s_-])", re.I)
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus\w*|repl(?:y|ies)|respond|discussion)(?:$|[\s_-])", re.I)

MAX_LINK_DENSITY = 0.4
SHORT = 70  # characters
LONG = 200
LOW_STOP_WORDS = 0.15
HIGH_STOP_WORDS = 0.3
_SENTENCE_END = re.compile(r"[.!?…。！？؟।۔][\"'»”’)\]」』]*$")

GOOD, BAD = True, False
# Parts are left out for their element ("aside") or only for a name that they bear ("named").
_ARTICLE, _ASIDE, _NAMED, _COMMENT, _SILENT = "article", "aside", "named", "comment", "silent"


class _Blocks(HTMLParser):
    """Collects (text, characters in links, declared role) of every block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, str | None]] = []
        self.open: list[tuple[str, str | None]] = []  # block-level elements and the role inside each
        self.parts: list[str] = []
        self.links = self.linked = 0

    def role(self) -> str | None:
        return self.open[-1][1] if self.open else None

    def teasers(self) -> bool:
        """Whether an article that begins here belongs to a list of other pages."""
        return any(tag in ("aside", "nav", "footer") for tag, _ in self.open)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.linked, self.role()))
        self.parts, self.linked = [], 0

    def end_head(self) -> None:
        self.end_block()
        del self.open[next(i for i, (tag, _) in enumerate(self.open) if tag == "head"):]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and tag not in IN_HEAD and (
                self.open[-1][0] == "head" or tag == "body" and any(t == "head" for t, _ in self.open)):
            self.end_head()
        if tag == "a":
            self.links += 1
        if tag in INLINE:
            return
        self.end_block()
        if tag in VOID:
            return
        if self.open and self.open[-1][0] == "p":
            self.open.pop()  # a paragraph ends where the next block begins
        role, names = self.role(), " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if role == _SILENT or tag in SILENT:
            role = _SILENT
        elif role == _COMMENT or _COMMENTS.search(names):
            role = _COMMENT
        elif tag == "main" or tag == "article" and not self.teasers():
            role = _ARTICLE
        elif tag in ASIDE or tag == "header" and role != _ARTICLE:
            role = _ASIDE
        elif tag not in ("html", "body") and role != _ASIDE and _ROLE.search(names) and not (
                role == _ARTICLE and _HEADER.search(names)):  # an article's own header holds its title
            role = _NAMED
        self.open.append((tag, role))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if self.role() != _SILENT:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def stop_density(text: str) -> float:
    """Share of stop words among the words of ``text``."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / max(1, len(words))


def weight(text: str) -> int:
    """Characters of ``text``; those of scripts that write a syllable or word in one count three times."""
    return len(text) + 2 * sum("\u2e80" <= c <= "\uffef" or c >= "\U00020000" for c in text)


def covered(blocks: list[tuple[str, int, str | None]]) -> bool:
    """Whether the stop words fit the language of most text without a declared role."""
    fit = other = 0
    for text, linked, role in blocks:
        if role is None and linked <= MAX_LINK_DENSITY * len(text):
            if stop_density(text) >= LOW_STOP_WORDS:
                fit += weight(text)
            elif _SENTENCE_END.search(text):
                other += weight(text)
    return fit >= other


def judge(text: str, linked: int, role: str | None, listed: bool = True) -> bool | None:
    """First pass: GOOD, BAD, or None if the block alone doesn't tell.

    ``listed`` says whether the stop words fit the page's language.
    """
    if role in (_ASIDE, _NAMED, _COMMENT):
        return BAD
    if role == _ARTICLE:
        return GOOD
    if linked > MAX_LINK_DENSITY * len(text):
        return BAD
    if len(text) < SHORT:
        return BAD if linked else None
    density = stop_density(text)
    if density >= HIGH_STOP_WORDS and len(text) > LONG:
        return GOOD
    return None if density >= LOW_STOP_WORDS or not listed else BAD


def judge_runs(texts: list[str], labels: list[bool | None], listed: bool) -> list[bool | None]:
    """``labels`` with GOOD for undecided blocks in a row that are an article together.

    They are if they are long and have many stop words, or fewer if the page has no
    other main text. Without fitting stop words, their whole sentences have to be long.
    """
    labels = list(labels)
    for least in (HIGH_STOP_WORDS, LOW_STOP_WORDS):
        for undecided, run in groupby(range(len(labels)), lambda i: labels[i] is None):
            run = list(run) if undecided else []
            if listed:
                whole = " ".join(texts[i] for i in run)
                good = len(whole) > LONG and stop_density(whole) >= least
            else:
                good = sum(weight(texts[i]) for i in run if _SENTENCE_END.search(texts[i])) > LONG
            if good:
                for i in run:
                    labels[i] = GOOD
        if GOOD in labels:
            break
    return labels


def inherit(labels: list[bool | None]) -> list[bool]:
    """Second pass: undecided blocks take the nearest decided label, GOOD if two are equally near, BAD if none."""
    far = len(labels) + 1
    before, last = [], (far, BAD)
    for label in labels:
        last = (0, label) if label is not None else (last[0] + 1, last[1])
        before.append(last)
    result, last = [], (far, BAD)
    for label, (distance, earlier) in zip(reversed(labels), reversed(before)):
        last = (0, label) if label is not None else (last[0] + 1, last[1])
        result.append(earlier if distance < last[0] else last[1] if last[0] < distance else earlier or last[1])
    return result[::-1]


def main_text(html: str | None) -> str:
    """The main text: blocks in page order, joined by one space; empty for null or if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    if not any(role == _ARTICLE for _, _, role in blocks):
        named = sum(len(text) for text, _, role in blocks if role == _NAMED)
        if 2 * named > sum(len(text) for text, _, _ in blocks):
            # What holds most of the page isn't a mere part of it, whatever its name.
            blocks = [(text, linked, None if role == _NAMED else role) for text, linked, role in blocks]
    listed = covered(blocks)
    labels = [judge(*block, listed) for block in blocks]
    keep = inherit(judge_runs([text for text, _, _ in blocks], labels, listed))
    return " ".join(text for (text, _, _), good in zip(blocks, keep) if good)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with its column ``html_col`` replaced by the main text in ``text_col``.

    A null page has an empty text. A column that is named ``text_col`` already is
    replaced; all others, and all rows, stay as they are.
    """
    rest = pages.drop(html_col, text_col)
    rows = rest.columns
    rows = pages.select(*[F.col(c) for c in rows], F.col(html_col).alias(text_col))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(text_col)], pa.string())
            yield batch.set_column(batch.schema.get_field_index(text_col), text_col, texts)

    return rows.mapInArrow(each, rows.schema)
