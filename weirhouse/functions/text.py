"""Text decoding and cleaning expressions. None of them raises on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to nine digits always fit in an int. The capture group excludes the fractional part.
_NUMBER_PATTERN = r"\A *([+-]?[0-9]{1,9})(?:\.[0-9]+)? *\z"


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def trimmed_or_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def parse_int_measure(text: Column, unit: str | None = None) -> Column:
    """Parse a measurement such as ``13 mph`` as an int, dropping ``unit`` and any fraction. Return null if invalid."""
    without_unit = F.replace(text, F.lit(unit)) if unit else text
    return F.nullif(F.regexp_extract(without_unit, _NUMBER_PATTERN, 1), F.lit("")).cast(
        "int"
    )


def title_case(text: Column) -> Column:
    """Convert text to title case. Unlike ``initcap``, any non-letter is a word boundary, as in ``Sur-Vik``."""

    def capitalise(token: Column) -> Column:
        word = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A\p{L}"), word).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}++|\P{L}++"), 0)
    return F.array_join(F.transform(tokens, capitalise), "")
