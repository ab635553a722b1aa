"""Helpers for quoting identifiers, literals and types in generated SQL."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def identifier(*parts: str) -> str:
    """Quote each identifier part with backticks and join the parts with dots."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(value: str | None) -> str:
    """Return an escaped SQL string literal, or ``NULL`` for ``None``."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def type_to_sql(data_type: DataType) -> str:
    """Render a data type as SQL DDL. Unlike ``simpleString``, this quotes struct field names."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{identifier(field.name)}: {type_to_sql(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_to_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return (
            f"map<{type_to_sql(data_type.keyType)}, {type_to_sql(data_type.valueType)}>"
        )
    return data_type.simpleString()
