"""Detect license texts and notices in documents using template matching."""

from __future__ import annotations

import re
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.tasks import map_slices, select_texts
from weirhouse.llm.templates import Automaton, words_of

_MATCH_TYPE = (
    "struct<start: long, end: long, literal: long, label: string, kind: string>"
)


class Template(NamedTuple):
    """A pattern in :mod:`weirhouse.llm.templates` syntax that identifies ``label``. ``kind`` is a user-defined tag."""

    label: str
    wording: str
    kind: str = "notice"


def load_standard_templates() -> list[Template]:
    """Load the bundled templates. Each label has one file, with its variants separated by ``---``."""
    files = sorted(
        resources.files(__package__).joinpath("license_templates").iterdir(),
        key=lambda file: file.name,
    )
    return [
        Template(file.name.removesuffix(".txt"), pattern)
        for file in files
        for pattern in re.split(r"(?m)^---$", file.read_text(encoding="utf-8"))
    ]


def scan_licenses(documents: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``labels`` and ``score`` for each document, without a shuffle.

    Each match has zero-based ``start`` and ``end`` word offsets, a ``literal`` word count, and its template's
    ``label`` and ``kind``. ``labels`` is deduplicated and sorted. The score is 0 if nothing matches, otherwise
    n / (n + 1) where n is the highest literal word count of any match, so a full license text scores close to 1.

    The full text is searched, and null text is treated as empty. Matches from different templates may overlap.
    Rows with null or duplicate IDs each produce an output row. Other input columns are ignored.
    """
    automata = [(Automaton(template.wording), template) for template in templates]

    def scan_batch(batch: pa.RecordBatch) -> dict:
        word_counts, matches = [], []
        for words in map(words_of, batch["text"].cast(pa.large_binary()).to_pylist()):
            distinct_words = set(words)
            word_counts.append(len(words))
            matches.append(
                [
                    (*span, template.label, template.kind)
                    for automaton, template in automata
                    if automaton.mandatory <= distinct_words
                    for span in automaton.spans(words)
                ]
            )
        return {"doc_id": batch["doc_id"], "n_words": word_counts, "matches": matches}

    max_literal_words = F.coalesce(F.array_max("matches.literal"), F.lit(0))
    return map_slices(
        select_texts(documents),
        scan_batch,
        f"doc_id long, n_words long, matches array<{_MATCH_TYPE}>",
    ).withColumns(
        {
            "matches": F.array_sort("matches"),
            "labels": F.array_sort(F.array_distinct("matches.label")),
            "score": max_literal_words / (max_literal_words + 1),
        }
    )
