"""Strict parsing and serialization of JSON payloads.

Spark's JSON parsers stop after the first value, so they accept ``{"a": 1} junk``. The parsers here wrap
the payload in a larger document and check for a closing sentinel, which rejects trailing content without a
second parse.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from weirhouse.functions.quoting import identifier

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Use a random field name so a payload cannot close the wrapper document and inject its own.
_SENTINEL = f"seal_{uuid.uuid4().hex[:16]}"

# Maps Spark variant type name prefixes to JSON types. All other types are numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def parse_json(value: Column, schema: StructType) -> Column:
    """Parse UTF-8 JSON against ``schema``. Malformed payloads and missing or mistyped fields become null.

    String fields coerce other JSON values to text, preserving the original formatting of numbers. Coercion is disabled
    in or below a field with the metadata ``"strict": true``, where strings and timestamps must be JSON strings.
    """
    element_type = StructType(
        [*_to_read_type(schema), StructField(_SENTINEL, BooleanType())]
    )
    wrapper_schema = (
        StructType().add(_SENTINEL, ArrayType(element_type)).add("faulty", "string")
    )
    text = _quote_decimals(_valid_text(value), schema)
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        # Spark keeps parsing after type mismatches and after some syntax errors. Allow only type mismatches.
        well_formed = (
            parsed["faulty"].isNull() | F.try_parse_json(parsed["faulty"]).isNotNull()
        )
        validated = _validate_strict_leaves(
            parsed[_SENTINEL][0].dropFields(_SENTINEL),
            schema,
            F.try_parse_json(_valid_text(value)),
        )
        return F.when(F.get(parsed[_SENTINEL], 1)[_SENTINEL] & well_formed, validated)

    return _let(
        F.from_json(
            wrapped,
            wrapper_schema,
            {**_STANDARD_JSON, "columnNameOfCorruptRecord": "faulty"},
        ),
        unwrap,
    )


def parse_json_variant(value: Column) -> Column:
    """Parse arbitrary UTF-8 JSON to a variant. Return null unless the input is exactly one valid JSON value."""
    sentinel = F.xxhash64(value)
    wrapped = F.concat(
        F.lit("["), _valid_text(value), F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap(parsed: Column) -> Column:
        has_sentinel = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(has_sentinel, F.try_variant_get(parsed, "$[0]", "variant"))

    return _let(F.try_parse_json(wrapped), unwrap)


def json_type(variant: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``; SQL null for a missing value."""
    type_map = F.create_map(
        *(F.lit(part) for pair in _JSON_TYPES.items() for part in pair)
    )
    spark_type = F.substring_index(F.schema_of_variant(variant), "<", 1)
    return F.when(
        variant.isNotNull(),
        F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number")),
    )


def json_members(variant: Column, path: str = "$") -> Column:
    """Return the JSON object at ``path`` as a ``map<string, variant>``, or null if there is no object."""
    return F.try_variant_get(variant, path, "map<string, variant>")


def encode_json(struct_col: Column) -> Column:
    """Serialize a struct to UTF-8 JSON bytes, writing null fields as JSON nulls."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"}).cast("binary")


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column and block predicate pushdown so downstream filters do not recompute it.

    Pushing a filter below a projection inlines the expression, which would parse each payload
    once per predicate. Spark does not push filters below the generator that produces their input.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_json_paths(df: DataFrame, text: Column, paths: Mapping[str, str]) -> DataFrame:
    """Add one string column per dotted JSON path such as ``$.data.wind``, parsing each document once."""
    segments = {name: _split_json_path(path) for name, path in paths.items()}
    parsed_df = with_pushdown_barrier(
        df, "_document", parse_json(text, _schema_from_paths(segments.values()))
    )
    return parsed_df.withColumns(
        {name: F.col(identifier("_document", *path)) for name, path in segments.items()}
    ).drop("_document")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), body)[0]


def _valid_text(value: Column) -> Column:
    return F.try_validate_utf8(value.cast("string"))


def _is_strict(field: StructField) -> bool:
    return field.metadata.get("strict", False)


def _item_type(container: ArrayType | MapType) -> DataType:
    return (
        container.elementType
        if isinstance(container, ArrayType)
        else container.valueType
    )


def _members(data_type: DataType, strict: bool = False) -> Iterator[tuple[str, bool]]:
    """Recursively yield each field's name and whether it is a non-strict string field."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield field.name, isinstance(field.dataType, StringType) and not (
                strict or _is_strict(field)
            )
            yield from _members(field.dataType, strict or _is_strict(field))
    elif isinstance(data_type, (ArrayType, MapType)):
        yield from _members(_item_type(data_type), strict)


def _quote_decimals(text: Column, schema: StructType) -> Column:
    """Quote decimals in non-strict string fields so Spark does not round-trip them through doubles."""
    fields = set(_members(schema))
    names = sorted(
        re.escape(name)
        for name, is_lenient in fields
        if is_lenient and (name, False) not in fields
    )
    decimal_regex = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?(?=\s*[,}])"
    return (
        F.regexp_replace(
            text, rf'("(?:{"|".join(names)})"\s*:\s*)({decimal_regex})', '$1"$2"'
        )
        if names
        else text
    )


def _to_read_type(data_type: DataType, strict: bool = False) -> DataType:
    """Replace strict timestamp types with strings, since Spark would interpret a number as epoch seconds."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _to_read_type(f.dataType, strict or _is_strict(f)))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_read_type(data_type.elementType, strict))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _to_read_type(data_type.valueType, strict))
    return (
        StringType() if strict and isinstance(data_type, TimestampType) else data_type
    )


def _has_strict_leaves(data_type: DataType, strict: bool) -> bool:
    if isinstance(data_type, StructType):
        return any(
            _has_strict_leaves(field.dataType, strict or _is_strict(field))
            for field in data_type
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return _has_strict_leaves(_item_type(data_type), strict)
    return strict and isinstance(data_type, (StringType, TimestampType))


def _validate_strict_leaves(
    parsed: Column, data_type: DataType, variant: Column, strict: bool = False
) -> Column:
    """Return ``parsed`` with mistyped strict leaf fields set to null.

    ``variant`` is the same value parsed as a variant. It is evaluated only for strings resembling another JSON type.
    """
    if isinstance(data_type, StructType):
        result = parsed
        for field in data_type:
            if _has_strict_leaves(
                field.dataType, field_strict := strict or _is_strict(field)
            ):
                validated = _validate_strict_leaves(
                    parsed[field.name],
                    field.dataType,
                    json_members(variant)[field.name],
                    field_strict,
                )
                result = result.withField(identifier(field.name), validated)
        return result
    if isinstance(data_type, ArrayType):
        items = F.try_variant_get(variant, "$", "array<variant>")
        return F.transform(
            parsed,
            lambda item, i: _validate_strict_leaves(
                item, data_type.elementType, F.get(items, i), strict
            ),
        )
    if isinstance(data_type, MapType):
        members = json_members(variant)
        return F.transform_values(
            parsed,
            lambda key, item: _validate_strict_leaves(
                item, data_type.valueType, members[key], strict
            ),
        )
    if isinstance(data_type, TimestampType):
        return F.when(parsed.rlike(r"^\d{4}-\d\d-\d\d"), parsed.try_cast("timestamp"))
    return F.when(
        ~parsed.rlike(r"^([-\d{\[]|true$|false$)")
        | (F.schema_of_variant(variant) == "STRING"),
        parsed,
    )


def _split_json_path(path: str) -> list[str]:
    if not re.fullmatch(r"\$(\.[^.\[\]*]+)+", path):
        raise ValueError(f"Not a dotted JSON path: {path!r}")
    return path.split(".")[1:]


def _schema_from_paths(paths: Iterable[list[str]]) -> DataType:
    """Build the minimal nested schema with a string leaf for each path."""
    paths = list(paths)
    if not any(paths):
        return StringType()
    if not all(paths):
        raise ValueError("One JSON path lies inside another")
    children: dict[str, list[list[str]]] = {}
    for first, *rest in paths:
        children.setdefault(first, []).append(rest)
    return StructType(
        [
            StructField(name, _schema_from_paths(subpaths))
            for name, subpaths in children.items()
        ]
    )
