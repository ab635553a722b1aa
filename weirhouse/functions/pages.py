"""Extract text from HTML elements by id.

Nesting, comments, scripts and entities require an HTML tokenizer, which Spark lacks. This is the
library's only Python UDF; it receives pages in Arrow batches.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# HTML elements whose content is code, not text.
CODE_TAGS = frozenset({"script", "style"})


class _ElementFinder(HTMLParser):
    """HTML parser that counts the elements matching each id and captures the text of the first match."""

    def __init__(self, ids: Sequence[str]) -> None:
        super().__init__(convert_charrefs=True)
        self.matches = dict.fromkeys(ids, 0)
        self.texts: dict[str, list[str]] = {}
        self._open_tags: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._gathering: dict[str, int] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        element_id = next((value for name, value in attrs if name == "id"), None)
        if element_id in self.matches:
            self.matches[element_id] += 1
            if element_id not in self.texts:
                self.texts[element_id] = []
                self._gathering[element_id] = len(self._open_tags)
        self._open_tags.append(tag)
        self._open_counts[tag] += 1
        if tag in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open_tags.pop()
            self._open_counts[closed_tag] -= 1
        if self._gathering:
            self._gathering = {
                name: depth
                for name, depth in self._gathering.items()
                if depth < len(self._open_tags)
            }

    def handle_data(self, data: str) -> None:
        if self._gathering and self._open_tags[-1] not in CODE_TAGS:
            for element_id in self._gathering:
                self.texts[element_id].append(data)


def find_elements(html: str | None, ids: Sequence[str]) -> list[dict]:
    """Return the match count and the trimmed text of the first match, if any, for each id in order."""
    finder = _ElementFinder(ids)
    finder.feed(html or "")
    finder.close()
    texts = {
        element_id: "".join(fragments).strip()
        for element_id, fragments in finder.texts.items()
    }
    return [
        {"id": name, "matches": finder.matches[name], "text": texts.get(name)}
        for name in ids
    ]


def elements_by_id(html: Column, ids: Sequence[str]) -> Column:
    """Apply :func:`find_elements` as an Arrow UDF returning ``array<struct<id, matches, text>>``."""
    target_ids = tuple(ids)
    element_type = pa.struct(
        [("id", pa.string()), ("matches", pa.int32()), ("text", pa.string())]
    )

    def find_in_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [find_elements(page.as_py(), target_ids) for page in pages],
            pa.list_(element_type),
        )

    # Pickle this module by value so executors do not need the library installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return F.arrow_udf(
        find_in_batch, "array<struct<id: string, matches: int, text: string>>"
    )(F.make_valid_utf8(html))
