"""Prune payload schema fields that a spec never references, so that the JSON reader skips them.

Spark only prunes a schema when fields are selected directly from ``from_json``, which strict parsing prevents.
Pruning here is name-based and conservative: ambiguous fields are kept.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

_IDENTIFIER_PATTERN = re.compile(r"\w+")
_LEAF_FIELD_PATTERN = re.compile(r"\w++(?!\.\w)")
_FIELD_PATH_PATTERN = re.compile(r"\w+(\.\w+)*")
# A wildcard may select every column, and a quoted identifier may contain any characters.
_WILDCARD_OR_BACKTICK_PATTERN = re.compile(r"(?<!\.)\*|`")


def prune_schema(
    column: str,
    schema: StructType,
    exploded_arrays: Sequence[tuple[str, str]],
    expressions: Sequence[str],
) -> StructType:
    """Return the subset of ``column``'s schema that ``expressions`` may reference.

    ``exploded_arrays`` holds (array expression, element alias) pairs. A field is kept if its name appears anywhere.
    All its nested fields are kept too if it is ever used other than to access a nested field or to be exploded.
    """
    sql_text = ",".join(
        [*expressions, *(array_expr for array_expr, _ in exploded_arrays)]
    ).lower()
    if _WILDCARD_OR_BACKTICK_PATTERN.search(sql_text):
        return schema
    referenced = set(_IDENTIFIER_PATTERN.findall(sql_text))
    fully_referenced = set(_LEAF_FIELD_PATTERN.findall(",".join(expressions).lower()))
    for array_expr, alias in reversed(exploded_arrays):
        if alias.lower() in fully_referenced or not _FIELD_PATH_PATTERN.fullmatch(
            array_expr
        ):
            fully_referenced.update(_LEAF_FIELD_PATTERN.findall(array_expr.lower()))

    def prune_type(name: str, data_type: DataType) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(
                prune_type(name, data_type.elementType), data_type.containsNull
            )
        if name.lower() in fully_referenced or not isinstance(data_type, StructType):
            return data_type
        required_fields = [
            field for field in data_type if field.name.lower() in referenced
        ] or data_type
        return StructType(
            [
                StructField(
                    f.name, prune_type(f.name, f.dataType), f.nullable, f.metadata
                )
                for f in required_fields
            ]
        )

    return prune_type(column, schema)
