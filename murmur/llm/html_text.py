"""Main text of web pages by the maximum-scoring region.

A page is a sequence of words and tags.  Words score by how often words in
the same kind of element are content, tags cost by how often they stand
outside content; the weights come from pages that mark their own article.
One linear scan finds the contiguous region with the highest total.  Blocks
of that region are the page's text, without elements that never hold content.

The weights are learned from a bounded sample of marked pages
(``SAMPLE_PAGES``); every page is then extracted whole, inside its task.
Null and empty pages give an empty text.  Unclosed and truncated markup is
read as far as it goes.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from murmur.llm.batches import text_slices, texts
from murmur.llm.tables import bounded_sample

#: Marked pages from which weights are learned.
SAMPLE_PAGES = 2_000
MARKERS = frozenset({"article"})

PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements whose content is not markup.
RAW = frozenset({"script", "style", "textarea", "title", "noscript", "template", "iframe"})
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"})
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
#: Elements, and words in class, id or role, that never hold an article's own text.
ASIDE = frozenset("nav footer aside form button select dialog menu svg canvas object audio video".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus "
    "footer form login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

#: Elements whose ids come from what they say, or that hold the article, whatever their names.
NAMED_FREELY = frozenset("body html article main h1 h2 h3 h4 h5 h6".split())

Item = tuple[str, str, int, bool]


def _set_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if not attributes or name in NAMED_FREELY:
        return False
    found = (" ".join(m).lower() for m in NAMES.findall(attributes))
    return any(not ASIDE_NAMES.isdisjoint(re.split(r"[\W_]+", f)) for f in found)


def items(html: str) -> list[Item]:
    """The page as (kind, text or tag, words, in article): kinds are ``tag:p`` and ``in:p``.

    Text in elements that are set aside has the kind ``aside``.  An element
    around the page's first article or main element is not set aside; later
    ones may be comments or teasers.
    """
    found: list[Item] = []
    #: For each item the innermost element around it that is set aside, by number, or 0.
    owners: list[int] = []
    asides, cleared, numbers = [0], {0}, count(1)
    awaited = {"article", "main"}
    open_tags: list[tuple[str, bool]] = []
    counts: Counter[str] = Counter()
    at = 0
    while at < len(html):
        m = PIECE.search(html, at)
        end = m.start() if m else len(html)
        if end > at:
            text = unescape(html[at:end])
            block = next((n for n, _ in reversed(open_tags) if n not in INLINE or n == "a"), "body")
            found.append((f"in:{block}", text, len(text.split()), any(counts[x] for x in MARKERS)))
            owners.append(asides[-1])
        if not m:
            break
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        found.append((f"tag:{name}", m[1], 0, any(counts[x] for x in MARKERS)))
        owners.append(0)
        if m[1]:
            if counts[name]:
                while True:
                    closed, was_aside = open_tags.pop()
                    counts[closed] -= 1
                    if was_aside:
                        asides.pop()
                    if closed == name:
                        break
        elif name in RAW:
            close = re.compile(rf"</{name}", re.IGNORECASE).search(html, at)
            at = close.start() if close else len(html)
            if close:
                tail = html.find(">", at)
                at = tail + 1 if tail >= 0 else len(html)
        elif name not in VOID:
            if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                _, was_aside = open_tags.pop()
                counts[name] -= 1
                if was_aside:
                    asides.pop()
            if name in awaited:
                awaited.remove(name)
                cleared.update(asides)
            put_aside = _set_aside(name, m[3], any(counts[x] for x in MARKERS))
            open_tags.append((name, put_aside))
            counts[name] += 1
            if put_aside:
                asides.append(next(numbers))
    return [item if owner in cleared else ("aside", *item[1:]) for item, owner in zip(found, owners)]


def learn(pages: Iterable[str]) -> dict[str, float]:
    """A weight for each kind of item, from pages that mark their article."""
    inside, outside = Counter({"in:p": 1}), Counter()
    for html in pages:
        for kind, _, words, marked in items(html):
            size = words if kind.startswith("in:") else 1
            (inside if marked and kind[4:] not in MARKERS else outside)[kind] += size
    weights = {}
    for kind in inside | outside:
        odds = math.log((inside[kind] + 1) / (outside[kind] + 1))
        weights[kind] = max(-4.0, min(4.0, odds)) if kind.startswith("in:") else -0.01 - max(0.0, -odds)
    return weights


def _weight(weights: dict[str, float], kind: str, words: int) -> float:
    if kind == "aside":
        return -0.1 * words
    if kind.startswith("in:"):
        return words * weights.get(kind, 1.0)
    return weights.get(kind, -0.5)


def main_text(html: str, weights: dict[str, float]) -> str:
    """The blocks of the best region, one per line."""
    found = items(html)
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, (kind, _, words, _) in enumerate(found):
        total += _weight(weights, kind, words)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    blocks: list[list[str]] = [[]]
    for kind, text, _, _ in found[slice(*region)]:
        if kind.startswith("in:"):
            blocks[-1].append(text)
        elif kind == "tag:br":
            blocks[-1].append(" ")
        elif kind != "aside" and kind[4:] not in INLINE:
            blocks.append([])
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def learn_weights(pages: DataFrame, html: str = "html", rows: int = SAMPLE_PAGES) -> dict[str, float]:
    """Weights from about ``rows`` of the pages that hold an article element."""
    marked = pages.select(F.col(html).alias("html")).where(F.col(html).rlike("(?i)<article[\\s>]"))
    return learn(r.html for r in bounded_sample(marked, rows).toLocalIterator())


def extract(df: DataFrame, weights: dict[str, float], html: str = "html", text: str = "text") -> DataFrame:
    """``df`` with the column ``text``: the main text of the whole ``html``, which is left out."""
    kept = [f for f in df.schema.fields if f.name != html]
    if text in {f.name for f in kept}:
        raise ValueError(f"column name already taken: {text}")
    schema = T.StructType([*kept, T.StructField(text, T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, html):
            columns = [batch.column(f.name) for f in kept] + [pa.array([main_text(h, weights) for h in texts(batch, html)], pa.string())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)
