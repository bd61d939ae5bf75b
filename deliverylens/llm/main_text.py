"""The main text of web pages, found by scoring the page's tree.

Each block of text earns points for its length and its commas. They go in full to
the element around it and in shrinking parts to those further out. What an element
has earned is cut by the share of its text that stands in links. The best element
leads to the article: the article or main element around it or, without one, itself
and all text beside it and further out that is neither an aside nor mostly links.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that are never part of an article.
DROPPED = set(
    "script style noscript template head title nav header footer aside button select option textarea input "
    "label dialog menu iframe object embed svg canvas audio video map".split()
)
#: Elements around controls, left out unless they hold the article: some sites put the whole page in one form.
FORMS = {"form", "fieldset"}
#: Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold a page's article by their meaning.
ARTICLES = {"article", "main"}
#: Classes, ids and roles of elements that are not part of an article, also joined as in "cookie-banner".
ASIDE_WORDS = set(
    "ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter "
    "notice notices notification pager pagination popup promo promotion related replies respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of readers' comments, which often are longer than the article.
COMMENT_WORDS = set("comment comments disqus replies respond".split())
#: Elements that are text, whatever they are called.
TEXTS = set("p h1 h2 h3 h4 h5 h6".split())
#: Another article beside the best joins it if it earns this share of its points, with less than so much of its text in links.
SIBLING_SHARE = 0.2
SIBLING_LINKS = 0.3
#: How far out points are passed.
LEVELS = 4


class Element:
    """An element of the page: its parts are texts and elements. An aside in doubt may turn out to hold the article."""

    __slots__ = ("tag", "parent", "parts", "aside", "in_doubt", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None, aside: bool = False, in_doubt: bool = False):
        self.tag, self.parent, self.aside, self.in_doubt = tag, parent, aside, in_doubt
        self.parts: list[str | Element] = []
        self.points, self.chars, self.link_chars = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.link_chars / max(self.chars, 1))


def _aside_words(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words by which a whole class, role or id says that an element is an aside.

    An id counts only as a single word: sections are often given their heading as id.
    """
    found: set[str] = set()
    for name, value in attrs:
        if value and name in ("class", "role", "id"):
            for each in value.lower().split():
                words = each.strip("-_0123456789").replace("_", "-").split("-")
                if ASIDE_WORDS.issuperset(words) and (name != "id" or len(words) == 1):
                    found.update(words)
    return found


class _TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing what the page leaves open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        #: How many elements of each kind are open, so that a stray end tag costs no search.
        self.open_tags: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._close("p", within=INLINE)
        if tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self._close(tag, within=INLINE | {"p"})
        words = _aside_words(attrs) if attrs and tag not in TEXTS else set()
        hidden = any(name == "hidden" for name, _ in attrs)
        never = tag in DROPPED or hidden
        aside = never or bool(words) or tag in FORMS
        element = Element(tag, self.open, aside, aside and not never and COMMENT_WORDS.isdisjoint(words))
        self.open.parts.append(element)
        if tag not in EMPTY:
            self.open = element
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def _close(self, tag: str, within: set[str] | None = None) -> None:
        """Close the innermost open ``tag``; with ``within``, only through elements of these kinds."""
        if not self.open_tags[tag]:
            return
        element, closed = self.open, [tag]
        while element.tag != tag:
            if within is not None and element.tag not in within:
                return
            closed.append(element.tag)
            element = element.parent
        self.open_tags.subtract(closed)
        self.open = element.parent

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)


def _walk(top: Element) -> Iterator[tuple[str | Element, Element | None, bool]]:
    """Each part below ``top`` that may belong to the article, in page order, and again each element's end."""
    stack: list[tuple[str | Element, Element | None, bool]] = [(top, None, False)]
    while stack:
        part, parent, ends = stack.pop()
        yield part, parent, ends
        if isinstance(part, Element) and not ends:
            stack.append((part, parent, True))
            stack += [
                (inner, part, False) for inner in reversed(part.parts) if isinstance(inner, str) or not inner.aside
            ]


def _keep_article_holders(root: Element) -> None:
    """What holds the article isn't an aside, whatever it is called; headings in an article's own header stay."""
    stack, found = [root], []
    while stack:
        element = stack.pop()
        inner = [part for part in element.parts if isinstance(part, Element)]
        stack += inner
        if element.tag in ARTICLES and not element.aside or element.tag == "h1":
            found.append(element)
    for element in found:
        outer, inside = element.parent, element.tag in ARTICLES
        while outer is not None:
            if outer.tag == "header" and element.tag == "h1":
                above = outer.parent
                while above is not None and above.tag not in ARTICLES:
                    above = above.parent
                if above is None or above.aside:
                    break
                outer.aside = False
                outer.parts = [part for part in outer.parts if isinstance(part, Element) and part.tag in ("h1", "h2", "h3")]
            elif inside and outer.tag not in DROPPED and outer.tag not in ARTICLES:
                outer.aside = False
            outer = outer.parent


def _keep_most_text(root: Element) -> None:
    """An aside in doubt stays if it holds most of the text, links left out, of the article around it or else of the page.

    Where an article stands beside it, the article is what the page is about.
    """
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack += [part for part in element.parts if isinstance(part, Element) and (part.in_doubt or not part.aside)]
    doubts = [element for element in order if element.aside and element.in_doubt]
    if not doubts:
        return
    sizes, with_article = dict.fromkeys(order, 0), set()
    for element in reversed(order):
        sizes[element] += sum(len(part.strip()) for part in element.parts if isinstance(part, str))
        if element.parent is not None and element.tag != "a":
            sizes[element.parent] += sizes[element]
            if element in with_article or element.tag in ARTICLES and sizes[element]:
                with_article.add(element.parent)
    for element in doubts:
        around = element.parent
        while around.parent is not None and around.tag not in ARTICLES:
            around = around.parent
        if around not in with_article and 2 * sizes[element] > sizes[around]:
            element.aside = False


def _blocks(top: Element) -> list[tuple[str, Element]]:
    """The blocks of text below ``top``, white space closed up, each with the element around it."""
    blocks, line, holder = [], [], top
    for part, parent, _ in _walk(top):
        if isinstance(part, str):
            if not line:
                holder = parent
            line.append(part)
        elif part.tag in ("br", "img", "wbr"):
            line.append(" " if part.tag == "br" else "")
        elif part.tag not in INLINE:
            if text := " ".join("".join(line).split()):
                blocks.append((text, holder))
            line = []
    if text := " ".join("".join(line).split()):
        blocks.append((text, holder))
    return blocks


def _score(root: Element) -> list[Element]:
    """Pass points from the blocks outwards; returns the elements that got some, in page order."""
    for part, parent, ends in _walk(root):
        if isinstance(part, str):
            parent.chars += len(part.strip())
        elif ends and parent is not None:
            parent.chars += part.chars
            parent.link_chars += part.chars if part.tag == "a" else part.link_chars
    scored: dict[int, Element] = {}
    for text, holder in _blocks(root):
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        while holder.tag in INLINE and holder.parent is not None:
            holder = holder.parent
        outer = holder.parent if holder.tag in ("p", "pre", "h1", "h2", "h3", "h4", "h5", "h6") else holder
        for level in range(LEVELS):
            if outer is None:
                break
            outer.points += points / (1, 2, 6, 9)[level]
            scored[id(outer)] = outer
            outer = outer.parent
    return list(scored.values())


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if the page has no text outside menus and the like."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    _keep_article_holders(builder.root)
    _keep_most_text(builder.root)
    scored = _score(builder.root)
    if not scored:
        return ""
    best = max(scored, key=Element.score)
    # An article's sections belong together: go out to the element that is the article by its meaning.
    outer = best
    while outer is not None:
        if outer.tag in ARTICLES:
            best = outer
            if outer.tag == "article":
                break
        outer = outer.parent
    chosen = [best]
    if best.tag not in ARTICLES:
        chosen = [_with_text_beside(best)]
    elif best.parent is not None:
        chosen = [part for part in best.parent.parts if isinstance(part, Element) and (part is best or _joins(part, best))]
    return "\n".join(text for element in chosen for text, _ in _blocks(element))


def _joins(sibling: Element, best: Element) -> bool:
    """Whether an element beside the best article is another part of it."""
    if sibling.aside or sibling.tag != best.tag or sibling.link_chars > SIBLING_LINKS * sibling.chars:
        return False
    return sibling.score() >= SIBLING_SHARE * best.score()


def _with_text_beside(best: Element) -> Element:
    """The outermost element with text beside the best one; what is mostly links on the way there is taken out."""
    article = inner = best
    while (outer := inner.parent) is not None:
        kept: list[str | Element] = []
        parts = [part for part in outer.parts if isinstance(part, str) or not part.aside]
        for loose, group in groupby(parts, lambda part: isinstance(part, str) or part.tag in INLINE):
            # Loose text is judged together with the links in it, each block by itself.
            for run in [list(group)] if loose else [[part] for part in group]:
                chars = sum(len(part.strip()) if isinstance(part, str) else part.chars for part in run)
                linked = sum(part.chars if part.tag == "a" else part.link_chars for part in run if isinstance(part, Element))
                if inner in run or 2 * linked <= chars:
                    kept += run
                    if chars and run != [inner]:
                        article = outer
        outer.parts, inner = kept, outer
    return article


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each row of ``pages``; reads ``html`` and no other column.

    A null or empty page has an empty text. Repeated rows each get a row.
    """

    @F.arrow_udf("string")
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in pages:
            yield pa.array([main_text(html.as_py()) for html in part], pa.string())

    return pages.select("page_id", "url", extract(F.col("html")).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the ``pages`` of a folder with their lengths in characters."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
