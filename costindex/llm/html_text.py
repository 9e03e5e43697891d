"""Main text of web pages by two passes of rules over blocks.

A page is cut into blocks at block-level tags.  The first pass looks at each
block alone: its place in the page, its length, its density of stop words and
its share of linked text make it text, boilerplate or undecided.  The second
pass gives undecided blocks the label of their nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from have in is it not of on or that the this to was were which with "
    "auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au dans de du elle en est et il la le les ne pas pour qui sur un une "
    "como con del el es esta las los no para por que se su una y".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
#: Parts of a page that never hold its main text.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer form head iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
#: Words of class and id names for readers' comments, adverts and teasers, in the singular.  They stay
#: boilerplate even where they hold an <article>.
ASIDE_WORDS = frozenset(
    "ad advert advertisement advertising advertorial comment disqus promo promoted promotion related replies reply "
    "respond sponsor sponsored".split()
)
#: The same for all other parts around the main text.
BOILERPLATE_WORDS = ASIDE_WORDS | frozenset(
    "banner breadcrumb consent cookie footer masthead menu modal nav navbar navigation newsletter notice popup share "
    "sharing sidebar social subscribe widget".split()
)
#: Words that only tell place or form, so that "site-footer" is a footer but "share-prices" is no share button.
PLACE_WORDS = frozenset(
    "area article bar block body bottom box button container content entry global group head header holder icon inner "
    "item left link list main media outer page panel post primary right row secondary section site slot thread "
    "top unit user wrap wrapper".split()
)
BOILERPLATE_ROLES = frozenset("banner complementary contentinfo dialog form navigation search".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LONG, SHORT = 200, 70
DENSE, LINKED = 0.3, 0.5
#: Links that make a block without stop words a bar of links.
BAR_LINKS = 3


def _named_parts(names: str) -> tuple[bool, bool]:
    """Whether a class or id attribute names an aside, and whether it names any boilerplate.

    A name counts as a whole: each of its words must be known.
    """
    aside = boilerplate = False
    for name in names.split():
        words = re.split(r"[_-]+|(?<=[a-z])(?=[A-Z])", name.split("--")[0])
        words = [w.lower() for w in words if w and not w.isdigit()]
        words = [w if w in BOILERPLATE_WORDS else w.removesuffix("s") for w in words]
        if all(w in BOILERPLATE_WORDS or w in PLACE_WORDS for w in words):
            boilerplate = boilerplate or any(w in BOILERPLATE_WORDS for w in words)
            aside = aside or words == ["sidebar"] or any(w in ASIDE_WORDS for w in words)
    return aside, boilerplate


@dataclass
class Block:
    """A run of text between two block-level tags."""

    text: str
    linked: int
    boilerplate: bool
    article: bool
    form: int  # number of the form around it, if only that speaks against it
    links: int


class _Blocks(HTMLParser):
    """Collects the blocks of a page; unclosed tags end with their parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # tag, in boilerplate for good, in boilerplate unless an article begins, in article, form, left out of its block
        self.open: list[tuple[str, bool, bool, bool, int, bool]] = []
        self.forms = 0
        self.parts: list[str] = []
        self.linked, self.links, self.in_link = 0, 0, False

    def _state(self) -> tuple[bool, bool, bool, int, bool]:
        return self.open[-1][1:] if self.open else (False, False, False, 0, False)

    def cut(self) -> None:
        """End the block before the state of the page changes."""
        text = " ".join("".join(self.parts).split())
        if text:
            aside, named, article, form, _ = self._block_state()
            self.blocks.append(Block(text, self.linked, aside or named, article, form, self.links))
        self.parts, self.linked, self.links = [], 0, 0

    def _block_state(self) -> tuple[bool, bool, bool, int, bool]:
        return next((state[1:] for state in reversed(self.open) if state[0] in BLOCK_TAGS), (False, False, False, 0, False))

    def _end_paragraph(self, tag: str) -> None:
        """A block ends an open paragraph, and a list item the one before it."""
        for k in range(len(self.open) - 1, -1, -1):
            name = self.open[k][0]
            if name == "p" or name == tag == "li":
                del self.open[k:]
            elif name in BLOCK_TAGS:
                break

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        block = tag in BLOCK_TAGS
        if block:
            self.cut()
            self._end_paragraph(tag)
            self.in_link = False  # a link left open doesn't reach into the next block
        if tag in VOID_TAGS:
            return
        given = {k: v or "" for k, v in attrs}
        role = given.get("role")
        main = tag in ("article", "main") or role == "main"
        aside, named, article, form, left_out = self._state()
        if main:  # whatever wraps the main text, only real asides take it along
            named, form = False, 0
        elif tag not in ("html", "body"):
            found = [_named_parts(given.get(k, "")) for k in ("class", "id")]
            aside = aside or any(a for a, _ in found)
            named = named or any(b for _, b in found)
        if tag == "form" or role == "form":
            self.forms += 1
            form = form or self.forms
        elif tag in BOILERPLATE_TAGS or tag == "header" and not article or role in BOILERPLATE_ROLES:
            aside = True
        aside = aside or "hidden" in given or given.get("aria-hidden") == "true"
        # An advert inside a sentence goes; the sentence around it stays one block.
        left_out = not block and (left_out or (aside or named) and not any(self._state()[:2]))
        self.open.append((tag, aside, named, article or main, form, left_out))
        if tag == "a" and not left_out:
            self.in_link = True
            self.links += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag in ("script", "style", "svg", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        block = tag in BLOCK_TAGS
        if block:
            self.cut()
        if tag == "a":
            self.in_link = False
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if not block and self.open[k][0] in BLOCK_TAGS:
                break  # the end of an inline part closes no block

    def handle_data(self, data):
        if self._state()[-1]:
            return
        self.parts.append(data)
        if self.in_link:
            self.linked += len("".join(data.split()))


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.cut()
    # A form around most of a page's text is a wrapper; others are for filling in.
    free = [b for b in parser.blocks if not b.boilerplate]
    for form in {b.form for b in free if b.form}:
        inside = [b for b in free if b.form == form]
        size = sum(len(b.text) for b in inside)
        if 2 * size <= sum(len(b.text) for b in free) or not any(_first_pass(b, False) for b in inside):
            for block in inside:
                block.boilerplate = True
    return parser.blocks


def _first_pass(block: Block, article: bool) -> bool | None:
    """True for text, False for boilerplate, None for undecided.

    ``article`` tells whether the block lies in the marked article: there only a bar
    of links is boilerplate, and text without links needs no further sign.
    """
    if block.boilerplate:
        return False
    words = block.text.lower().split()
    linked = block.linked / max(len("".join(words)), 1)
    dense = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words) >= DENSE
    if linked > LINKED:
        if article and dense:
            return True
        return None if article and block.links < BAR_LINKS else False
    if article:
        return True if linked == 0 or dense or len(block.text) >= LONG else None
    if block.text.startswith("©") or len(block.text) < SHORT:
        return None
    return True if dense or len(block.text) >= LONG and linked < 0.2 else None


def main_text(html: str | None) -> str:
    """The text blocks of a page in their order, joined by empty lines.

    Where a page marks its article, blocks outside it are boilerplate, unless
    running text is found only outside: then the marked parts are teasers and all blocks
    are judged alike.  Null and empty pages, and pages without text, give an empty string.
    """
    blocks = page_blocks(html or "")
    inside = [b for b in blocks if b.article and not b.boilerplate]
    alone = lambda found: any(_first_pass(b, False) for b in found)
    marked = bool(inside) and (alone(inside) or not alone(b for b in blocks if not b.article))
    labels = [_first_pass(b, marked) if b.article or not marked else False for b in blocks]
    # Inside a marked article, what lies around the article decides nothing.
    decided = [label is not None and (b.article or not marked) for b, label in zip(blocks, labels)]
    before, last = [], None
    for k in range(len(blocks)):
        last = k if decided[k] else last
        before.append(last)
    kept, following = [], None
    for k in range(len(blocks) - 1, -1, -1):
        following = k if decided[k] else following
        if labels[k] is False:
            continue
        near = [j for j in (before[k], following) if j is not None]
        # Of two equally near neighbours, text wins.
        label = labels[min(near, key=lambda j: (abs(j - k), not labels[j]))] if near else True
        if label:
            kept.append(blocks[k].text)
    return "\n\n".join(reversed(kept))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to every row of ``pages``.

    Columns of ``pages`` with these names are replaced.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text).astype(object)

    texts = pages.withColumn("text", extract(F.coalesce(F.col(html).cast("string"), F.lit(""))))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
