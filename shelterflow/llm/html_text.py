"""Take the main text out of web pages with rules on blocks, in two passes.

A page is cut into blocks at block-level tags. The first pass labels a block as text
or boilerplate from where it stands (navigation, footers, forms, adverts, comments and
the like are boilerplate, unless they wrap the article), its share of link text, its length and its share of stop
words. Short blocks often stay undecided; the second pass gives them the label of the
nearest decided block in the same part of the page, article or surroundings. The
surroundings are left out if the article holds more main text than they do.

Null and empty pages, and pages without text, give an empty text. Repeated pages each
give theirs. Unclosed and stray tags are tolerated. Work grows in proportion to a
page's length.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterflow.llm.words import text_batches

#: An svg, select or button is left out only if it is closed before the next one and, for svg,
#: before HTML blocks go on. Otherwise just its tag is.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|title)\b[^>]*+>"
    r".*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<svg\b(?:"[^"<]*+"|'[^'<]*+'|[^<>])*+(?<!/)>"""
    r"[^<]*+(?:<(?!/?(?:svg|p|div|h[1-6]|[uo]l|li|table|article|main|section|body)\b)[^<]*+)*+"
    r"</svg\s*+>"
    r"|<(?P<control>select|button)\b[^>]*+>[^<]*+(?:<(?!/?(?P=control)\b)[^<]*+)*+"
    r"</(?P=control)\s*+>"
    r"""|<(?P<end>[/!?]?)(?P<name>[a-z][a-z0-9:-]*+)(?P<rest>(?:"[^"<]*+"|'[^'<]*+'|[^<>])*+)>""",
    re.S | re.I)
ATTRIBUTES = re.compile(
    r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
NOT_SHOWN = re.compile(r"\bdisplay\s*:\s*none\b", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label
    mark q s samp small span strike strong sub sup time tt u var wbr br td th
    svg select button""".split())
SPACED = frozenset("br td th img input".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = frozenset("article main".split())
OUTSIDE = frozenset("head nav header footer aside menu dialog object".split())
#: Words in class, id or role that mark a part of the page as boilerplate. In has-sidebar or
#: content-sidebar-wrap they tell of the layout instead.
OUTSIDE_LABELS = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?!(?<=\bcontent[_-])sidebar)(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|cookies?|disqus"
    r"|footer|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager"
    r"|pagination|popup|promo\w*|recommend\w*|related|repl(?:y|ies)|search|shar(?:e|ing)|sidebar"
    r"|social|sponsor\w*|subscribe|toolbar|widgets?)(?=$|[\s_-])", re.I)

#: Readers' comments can be longer than the article, and each can be an article element.
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|repl(?:y|ies))(?=$|[\s_-])", re.I)

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""a and are as at be but by for from has have he in is it not of on or that
    the this to was were which with you
    auf aus das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au avec ce dans des du elle en est et il la le les ne par pas plus pour que qui sur un une
    al como con de del el ella las lo los más no para por se sin su sus una y""".split())

SHORT, LONG = 70, 200
LINKED, STOP_SHARE = 0.5, 0.2


@dataclass
class Block:
    text: str
    linked: int
    tag: str
    main: bool
    outside: bool

    @property
    def weight(self) -> int:
        """The length of the text without its links."""
        return len(self.text) - self.linked


@dataclass
class Mark:
    """A form, or an element whose labels tell of boilerplate."""

    above: Mark | None
    comments: bool
    held: int = 0
    wraps: bool = False

    def release(self) -> None:
        """It wraps the article, and so do the marked elements around it."""
        mark: Mark | None = self
        while mark and not mark.wraps:
            mark.wraps, mark = True, mark.above


def is_hidden(attributes: dict[str, str]) -> bool:
    return (attributes.get("hidden", "false").lower() != "false"
            or attributes.get("aria-hidden", "").lower() == "true"
            or bool(NOT_SHOWN.search(attributes.get("style", ""))))


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, with white space collapsed."""
    found: list[Block] = []
    # Open elements that are neither inline nor void: (name, in the article, boilerplate).
    open_ = [("", False, False)]
    # For each of them the innermost mark, and whether the mark could wrap the article there.
    marks: list[tuple[Mark | None, bool]] = [(None, False)]
    marked: list[tuple[Mark | None, bool]] = []
    names: Counter[str] = Counter()
    pieces: list[str] = []
    linked = links = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            found.append(Block(text, linked, *open_[-1]))
            marked.append(marks[-1])
        pieces.clear()
        linked = 0

    for match in MARKUP.finditer(page):
        if match.start() > at:
            piece = html.unescape(page[at:match.start()])
            pieces.append(piece)
            if links:
                linked += len(piece.strip())
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            links = int(not match["end"])
        if name in INLINE:
            if name in SPACED:
                pieces.append(" ")
            continue
        close()
        if match["end"] == "/":
            while names[name]:
                ended = open_.pop()[0]
                marks.pop()
                names[ended] -= 1
                if ended == name:
                    break
        elif not match["end"] and name not in VOID:
            links = 0
            if name in ("p", "li") and open_[-1][0] in ("p", name):
                names[open_.pop()[0]] -= 1
                marks.pop()
            _, main, outside = open_[-1]
            mark, wrapped = marks[-1]
            attributes = {key.lower(): a or b or c
                          for key, a, b, c in ATTRIBUTES.findall(match["rest"])}
            labels = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
            if name == "body":
                outside = False
            elif name != "html":
                outside |= name in OUTSIDE or is_hidden(attributes)
                if name == "form" or name != "main" and OUTSIDE_LABELS.search(labels):
                    mark, wrapped = Mark(mark, bool(COMMENTS.search(labels))), name == "form"
            is_main = name in MAIN or "main" in labels.lower().split()
            if name == "main" and mark and not outside:
                mark.release()
            names[name] += 1
            open_.append((name, main or is_main, outside))
            marks.append((mark, wrapped or is_main))
    pieces.append(html.unescape(page[at:]))
    close()
    release_wrappers(found, marked)
    for block, (mark, _) in zip(found, marked):
        block.outside |= mark is not None and not mark.wraps
    return found


def release_wrappers(found: list[Block], marked: list[tuple[Mark | None, bool]]) -> None:
    """Release the marks that hold more of the article's text than there is without any mark."""
    free = 0
    for block, (mark, wrapped) in zip(found, marked):
        if decide(block):
            if mark is None or mark.wraps:
                free += block.weight
            elif wrapped:
                mark.held += block.weight
    for comments in (False, True):
        for mark, _ in marked:
            if mark and mark.comments == comments and mark.held > free:
                mark.release()
        if free or any(mark and mark.wraps for mark, _ in marked):
            break


def decide(block: Block) -> bool | None:
    """Whether a block is main text; None if it is too short to tell."""
    if block.outside:
        return False
    if block.linked > LINKED * len(block.text):
        return None if block.tag == "p" or block.tag in HEADINGS else False
    if len(block.text) < SHORT:
        return None
    if block.main or len(block.text) >= LONG:
        return True
    words = re.findall(r"\w+", block.text.lower())
    return True if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words) else None


def main_text(page: str | None) -> str:
    """The blocks of main text, joined by empty lines."""
    found = blocks(page or "")
    article = 0
    kept: dict[int, str] = {}
    for part in (True, False):
        own = [k for k, b in enumerate(found) if b.main == part and not b.outside]
        labels = [decide(found[k]) for k in own]
        weight = sum(found[k].weight for k, label in zip(own, labels) if label)
        if part:
            article = weight
        elif article > weight:
            continue
        # Distance to, and label of, the nearest decided block before and after.
        before, after = [None] * len(own), [None] * len(own)
        for side, order in ((before, range(len(own))), (after, reversed(range(len(own))))):
            last = None
            for k in order:
                last = (0, labels[k]) if labels[k] is not None else last and (last[0] + 1, last[1])
                side[k] = last
        for k, near in zip(own, zip(before, after)):
            nearest = min((n for n in near if n), key=lambda n: (n[0], not n[1]), default=(0, True))
            if nearest[1]:
                kept[k] = found[k].text
    return "\n\n".join(kept[k] for k in sorted(kept))


def extract(pages: DataFrame, columns: list[str] | None = None, page: str = "html") -> DataFrame:
    """(document, text): the main text of each page. ``document`` holds the named columns."""
    columns = [c for c in pages.columns if c != page] if columns is None else columns
    schema = T.StructType([T.StructField("document", T.StructType([pages.schema[c]
                                                                   for c in columns])),
                           T.StructField("text", T.StringType())])

    def extracting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "page"):
            texts = [main_text(p) for p in batch.column("page").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(texts, pa.string())],
                                             schema.names)

    return (pages.select(F.struct(*columns).alias("document"), F.col(page).alias("page"))
            .mapInArrow(extracting, schema))
