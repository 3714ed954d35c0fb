"""The main text of web pages, by two passes over their text blocks.

The first pass decides the clear cases: a block in a menu, form, advert or the
like, or one outside a marked article that is mostly links, is left out; a long one with many stop
words belongs to the article. The second pass gives every block that is still
open, mostly short ones, the label of its nearest decided neighbours in the
same part of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgrid.llm.storage import python_ready

LONG_WORDS = 12
STOP_WORD_SHARE = 0.2
LINK_SHARE = 0.5
STOP_WORDS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was were will with
als auf aus bei das dem den der des die ein eine für im ist mit nicht sich und von zu
au aux avec ce dans de des du en est et il la le les par pas pour que qui sur un une
al como con del el en es la las los no o para por que se su un una y
""".split())
WORD = re.compile(r"[^\W\d_]+")

SKIPPED = {"script", "style", "template", "noscript", "title", "svg", "iframe", "object", "select", "textarea", "button"}
# These parts begin behind an unclosed control, not inside it.
BEHIND_CONTROLS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "article", "main", "section", "nav", "header", "footer", "aside", "form"}
CONTROLS = {"button", "select"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "em", "font", "i", "img", "kbd", "label", "mark", "q", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
ARTICLE_PARTS = {"article", "main"}
OTHER_PARTS = {"nav", "footer", "aside", "form", "menu", "dialog"}
PARTS = ARTICLE_PARTS | OTHER_PARTS | {"header", "div", "section", "ul", "ol", "table"}
OTHER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
# Words in the class or id of a part that isn't the article.
OTHER_NAMES = frozenset("""
ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
disclaimer disqus footer login masthead menu modal nav navbar navigation newsletter notice notices notification pager
pagination popup promo promotion related reply replies respond share sharing sidebar signup social sponsor sponsored
subscribe toolbar widget
""".split())
# Parts whose article elements aren't the page's own article, by tag and by name; "has-comments" isn't one.
FOREIGN_PARTS = {"aside", "nav", "footer"}
FOREIGN_NAME = re.compile(r"(?<!\S)((comments?|disqus|related|reply|replies|respond)(?![a-z])|sidebar(?!\S))")
NAME = re.compile(r"[a-z]+")


@dataclass
class Block:
    part: int  # number of the part of the page that the block stands in
    article: bool | None  # what that part says: article, something else, or nothing
    text: list[str] = field(default_factory=list)
    linked: int = 0


class Blocks(HTMLParser):
    """Collects the text blocks of a page; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[tuple[str, int, bool | None]] = [("body", 0, None)]
        self.foreign = 0  # depth of the outermost open part with articles of others, 0 if there is none
        self.count, self.skipped, self.links = 0, "", 0
        self.inside: Counter[str] = Counter()  # parts opened within what is skipped
        self.blocks = [Block(0, None)]

    def _cut(self) -> None:
        _, part, article = self.parts[-1]
        if self.blocks[-1].text:
            self.blocks.append(Block(part, article))
        else:
            self.blocks[-1] = Block(part, article)

    def _article(self, tag: str, attrs: dict[str, str | None]) -> bool | None:
        around = self.parts[-1][2]
        named = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower()
        names = NAME.findall(named)
        if not self.foreign and (tag in FOREIGN_PARTS or FOREIGN_NAME.search(named)):
            self.foreign = len(self.parts)
        if tag in ARTICLE_PARTS and attrs.get("role") not in OTHER_ROLES:
            # Names like "has-sidebar" say little about an article, but a comment may be marked as one of its own.
            return not self.foreign
        if tag in OTHER_PARTS or attrs.get("role") in OTHER_ROLES or not OTHER_NAMES.isdisjoint(names):
            return False
        return False if tag == "header" and not around else around

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.skipped in CONTROLS and tag in BEHIND_CONTROLS:
            self.skipped = ""
        if self.skipped:
            self.inside[tag] += tag in PARTS
            return
        if tag in SKIPPED:
            self.skipped = tag
            self.inside.clear()
        elif tag == "a":
            self.links = 1
        elif tag not in INLINE:
            self.links = 0
            if self.parts[-1][0] == "p":  # a paragraph ends where the next block begins
                self.parts.pop()
            if tag in PARTS or tag == "p" and self._article(tag, dict(attrs)) is False:
                article = self._article(tag, dict(attrs))
                marked = article is not self.parts[-1][2] or tag in ARTICLE_PARTS
                self.count += marked
                self.parts.append((tag, self.count if marked else self.parts[-1][1], article))
            self._cut()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and not self.skipped:
            self._cut()

    def handle_endtag(self, tag: str) -> None:
        if self.skipped and tag != self.skipped and tag in {name for name, _, _ in self.parts[1:]}:
            if not self.inside[tag]:  # the part around it ends, so it does too
                self.skipped = ""
            self.inside[tag] -= 1
        if self.skipped:
            self.skipped = "" if tag == self.skipped else self.skipped
        elif tag == "a":
            self.links = 0
        elif tag not in INLINE:
            open_tags = [name for name, _, _ in self.parts]
            if tag in open_tags[1:]:
                del self.parts[len(open_tags) - 1 - open_tags[::-1].index(tag):]
                self.foreign = self.foreign if self.foreign < len(self.parts) else 0
            self._cut()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.blocks[-1].text.append(data)
            self.blocks[-1].linked += self.links * len(data.strip())


def _first_pass(block: Block, text: str) -> bool | None:
    if block.article is False:
        return False
    if block.linked > LINK_SHARE * len(text):
        return None if block.article else False  # an article's title may be a link
    words = WORD.findall(text.lower())
    stop_words = sum(word in STOP_WORDS for word in words)
    return True if len(words) >= LONG_WORDS and stop_words >= STOP_WORD_SHARE * len(words) else None


def _second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    marked = any(block.article for block in blocks)
    before: list[bool | None] = []
    after: list[bool | None] = []
    for found, order in ((before, range(len(blocks))), (after, range(len(blocks) - 1, -1, -1))):
        nearest: dict[int, bool] = {}
        for i in order:
            found.append(nearest.get(blocks[i].part))
            if labels[i] is not None:
                nearest[blocks[i].part] = labels[i]
    result = []
    for block, label, near in zip(blocks, labels, zip(before, reversed(after), strict=True), strict=True):
        if label is None:
            decided = [x for x in near if x is not None]
            # Without neighbours, what the part is marked as counts, and on a page without marks all text.
            label = any(decided) if decided else bool(block.article) or not marked
        result.append(label and (bool(block.article) or not marked))
    return result


def main_text(html: str | None) -> str:
    """The article of one page; blocks are joined by one space."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    texts = [" ".join("".join(block.text).split()) for block in parser.blocks]
    found = [(block, text) for block, text in zip(parser.blocks, texts, strict=True) if text]
    blocks = [block for block, _ in found]
    keep = _second_pass(blocks, [_first_pass(block, text) for block, text in found])
    return " ".join(text for (_, text), kept in zip(found, keep, strict=True) if kept)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def page_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, and ``n_chars``, its length, in place of the column ``html``.

    White space within a block counts as one space and character references
    are decoded. A null or empty page has an empty text; every row is kept.
    """
    python_ready(pages.sparkSession)
    extract = F.pandas_udf(_main_texts, "string")
    return (pages.withColumn("text", extract(F.coalesce(F.col(html), F.lit("")))).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*(c for c in pages.columns if c not in {html, "text", "n_chars"}), "text", "n_chars"))
