"""Microformat items, such as contact cards, that class names mark up in web pages."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame

from quarry.functions import html as H

TAG = re.compile(H.TAG)
NAME = re.compile(r"</?([^\s/>]+)")
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
REFERENCE_AS_TEXT = re.compile(H.REFERENCE_AS_TEXT)
SPACES = re.compile(r"\s+")
#: Elements that never have content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PROPERTY = ("p-", "u-", "dt-", "e-")
ROWS = "page_id long, item_no int, type string, position int, property string, value string"


@dataclass
class Element:
    """An open element: where its content starts, the item it is or lies in, and its properties that need its text."""

    name: str
    start: int
    item: Item | None
    waiting: list[int]


@dataclass
class Item:
    number: int
    type: str
    properties: list[list[str | None]] = field(default_factory=list)


def text_of(fragment: str) -> str:
    """Text without tags, references decoded and white space collapsed."""
    return SPACES.sub(" ", unescape(TAG.sub("", fragment))).strip()


def attributes(tag: str) -> dict[str, str]:
    """Values by lowercase name, references decoded; the first of a repeated attribute counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(NAME.sub("", tag, count=1)):
        found.setdefault(name.lower(), unescape(REFERENCE_AS_TEXT.sub("&amp;", "".join(values))))
    return found


def page_items(html: str) -> list[Item]:
    """All items of a page without scripts, styles and comments, in document order.

    A property belongs to the nearest item around its element.  An end tag also
    closes what is still open inside its element; one without a start tag is
    ignored.
    """
    items: list[Item] = []
    stack: list[Element] = []

    def close(end: int) -> None:
        element = stack.pop()
        if element.waiting:
            outer = stack[-1].item if stack else None
            for place in element.waiting:
                outer.properties[place][1] = text_of(html[element.start:end])

    for match in TAG.finditer(html):
        tag = match[0]
        name = NAME.match(tag)
        if name is None or tag[1] in "!?":
            continue
        kind = name[1].lower()
        if tag[1] == "/":
            if any(e.name == kind for e in stack):
                while stack[-1].name != kind:
                    close(match.start())
                close(match.start())
            continue
        given = attributes(tag)
        classes = list(dict.fromkeys(given.get("class", "").split()))
        outer = stack[-1].item if stack else None
        waiting = []
        for prop in (c for c in classes if c.startswith(PROPERTY) and outer is not None):
            value = given.get("href", given.get("src")) if prop.startswith("u-") else None
            if value is None:
                waiting.append(len(outer.properties))
            outer.properties.append([prop, value])
        item = next((Item(len(items) + 1, c) for c in classes if c.startswith("h-")), None)
        if item is not None:
            items.append(item)
        stack.append(Element(kind, match.end(), item or outer, waiting))
        if kind in EMPTY or tag.endswith("/>"):
            close(match.end())
    while stack:
        close(len(html))
    return items


def microformats(pages: DataFrame) -> DataFrame:
    """(page_id, item_no, type, position, property, value) of every property of every item of ``pages`` (page_id, html).

    Items are numbered in document order, those without properties too, and so are
    an item's properties.  The value of a ``u-`` property is the element's link as
    written; all others have the element's text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(page, item.number, item.type, position, *prop) for page, html in batch.itertuples(index=False)
                    for item in page_items(html) for position, prop in enumerate(item.properties, 1)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in ROWS.split(", ")])

    return pages.where("html is not null").select("page_id", H.without_code("html").alias("html")).mapInPandas(run, ROWS)
