"""Edge-case tests for column functions."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import at
from weirhouse.frames import create_small_df
from weirhouse.functions.clock import elapsed, floor_timestamp, utc_day, utc_week
from weirhouse.functions.pages import elements_by_id, find_elements
from weirhouse.functions.payloads import (
    encode_json,
    json_type,
    parse_json_variant,
    parse_json,
    with_json_paths,
)
from weirhouse.functions.quoting import identifier, literal, type_to_sql
from weirhouse.functions.text import title_case, utf8_text, parse_int_measure
from weirhouse.session import overridden

# Synthetic malformed payloads for these tests.
MALFORMED = [
    b"",
    b"upstream timed out",
    b'{"data": {"name": "x"',
    b'{"data": {"name": "x"}',
    b'{"data": {"name": "x"}} junk',
    b'{"data": {"name": "x"}}}',
    b'{"data": {"name": "x"}}]',
    b'{"data": {"name": "x"}}, {"data": {"name": "y"}}',
    b'{"data": {"name": "x"}}],"x":[1',
    b'{"data": {"name": "x"}}],"values":[{"data": {"name": "y"}}',
    b"{'data': {'name': 'x'}}",
    b'{"data": {"name": "x", "size": NaN}}',
    b'{"data": {"size": 1, "name": "\\u00", "other": 2}}',
    b'{"data": {"name": "caf\xe9"}}',
]


def evaluate(spark, column_fn, data_type, values):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(column_fn(F.col("x"))).toArrow().column(0).to_pylist()


def test_parse_int_measure_accepts_only_plain_decimals(spark):
    cases = {
        "7": 7,
        " 7% ": 7,
        "%7%%": 7,
        "-5.5": -5,
        "+012": 12,
        "999999999": 999999999,
        "-0.9": 0,
    }
    cases |= dict.fromkeys(
        [
            "",
            "N/A",
            "--",
            "5.",
            ".5",
            "1e3",
            "7\n",
            "\t7",
            "1 2",
            "1234567890",
            "٣",
            "41°F",
            None,
        ]
    )
    assert evaluate(
        spark, lambda x: parse_int_measure(x, "%"), "string", cases
    ) == list(cases.values())


def test_title_case_capitalizes_after_any_non_letter(spark):
    cases = {
        "port ÄLBY": "Port Älby",
        "sur-vik": "Sur-Vik",
        "o'ØY+2nd": "O'Øy+2Nd",
        "": "",
        None: None,
    }
    assert evaluate(spark, title_case, "string", cases) == list(cases.values())


def test_utf8_text_replaces_invalid_bytes(spark):
    # The invalid byte is synthetic test data.
    assert evaluate(
        spark, utf8_text, "binary", [b"a\xffb", b"", None, "é".encode()]
    ) == ["a�b", "", None, "é"]


def test_elapsed_floors_positive_and_negative_durations(spark):
    timestamps = [
        at(microseconds=micros) for micros in (1999, 1000, 0, -1, -1000, -1001)
    ]
    assert evaluate(
        spark, lambda x: elapsed(F.lit(at()), x), "timestamp", timestamps
    ) == [1, 1, 0, -1, -1, -2]


def test_timestamp_truncation_ignores_session_time_zone(spark):
    timestamps = [at(), at(microseconds=-1), datetime(1969, 12, 31, 23, 30, tzinfo=UTC)]
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        days = evaluate(spark, utc_day, "timestamp", timestamps)
        weeks = evaluate(spark, utc_week, "timestamp", timestamps)
        hours = evaluate(
            spark,
            lambda x: floor_timestamp(x, timedelta(hours=1)),
            "timestamp",
            timestamps,
        )
    assert days == [date(2025, 3, 3), date(2025, 3, 2), date(1969, 12, 31)]
    assert weeks == [date(2025, 3, 3), date(2025, 2, 24), date(1969, 12, 29)]
    assert hours == [at(), at(hours=-1), datetime(1969, 12, 31, 23, tzinfo=UTC)]


def test_malformed_json_is_null_with_and_without_schema(spark):
    schema = StructType.fromDDL("data struct<name: string, size: double>")
    assert evaluate(spark, lambda x: parse_json(x, schema), "binary", MALFORMED) == [
        None
    ] * len(MALFORMED)
    assert all(
        evaluate(spark, lambda x: parse_json_variant(x).isNull(), "binary", MALFORMED)
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    schema = StructType.fromDDL(
        "name string, size double, items array<struct<a: int, b: int>>"
    )
    payloads = [
        '{"size": "n/a", "name": 5, "items": [{"a": "x", "b": 1}, null]}',
        '{"Name": "x", "size": 2}',
    ]
    assert evaluate(spark, lambda x: parse_json(x, schema), "string", payloads) == [
        {"name": "5", "size": None, "items": [{"a": None, "b": 1}, None]},
        {"name": None, "size": 2.0, "items": None},
    ]


def test_number_in_string_field_preserves_original_formatting(spark):
    numbers = ["28.50", "1e2", "12345678.5", "-0.0E+1", "7"]
    payloads = [
        f'{{"note": "\\"size\\": 1.0}}", "size" : {number}, "ratio": 0.50}}'
        for number in numbers
    ]
    schema = StructType.fromDDL("note string, size string, ratio double")
    expected = [
        {"note": '"size": 1.0}', "size": number, "ratio": 0.5} for number in numbers
    ]
    assert evaluate(
        spark, lambda x: parse_json(x, schema), "string", [*payloads, '{"size": 01.5}']
    ) == [*expected, None]


def test_strict_strings_and_timestamps_must_be_json_strings(spark):
    fields = "location string, model string, issued_at timestamp, tags map<string, string>, kinds array<string>"
    schema = StructType().add(
        "data", StructType.fromDDL(fields), metadata={"strict": True}
    )
    payloads = [
        '{"data": {"location": 7, "model": true, "issued_at": 12345, "tags": {"a": 1, "b": "1"}, "kinds": [{}, "{}"]}}',
        '{"data": {"location": "7", "model": "true", "issued_at": "2025-03-03T01:00:00+01:00"}}',
    ]
    assert evaluate(
        spark, lambda x: parse_json(x, schema)["data"], "string", payloads
    ) == [
        {
            "location": None,
            "model": None,
            "issued_at": None,
            "tags": [("a", None), ("b", "1")],
            "kinds": [None, "{}"],
        },
        {
            "location": "7",
            "model": "true",
            "issued_at": at(),
            "tags": None,
            "kinds": None,
        },
    ]


def test_json_types(spark):
    cases = {
        '"7"': "string",
        "7": "number",
        "7.5": "number",
        "1e99": "number",
        "true": "boolean",
        "null": "null",
    }
    cases |= {'{"a": 1, "a": 2}': "object", "[]": "array", "nope": None}
    assert evaluate(
        spark, lambda x: json_type(parse_json_variant(x)), "string", cases
    ) == list(cases.values())


def test_json_encoding_round_trips_strings(spark):
    texts = [
        'say "hi"',
        "back\\slash",
        "two\nlines\t",
        "Älby 🌧",
        "\x00",
        "",
        "null",
        None,
    ]
    schema = StructType.fromDDL("x string")
    assert (
        evaluate(
            spark,
            lambda x: parse_json(encode_json(F.struct(x)), schema)["x"],
            "string",
            texts,
        )
        == texts
    )


def test_json_paths(spark):
    df = create_small_df(
        spark, [('{"a": {"b": " x ", "c": {"d": 4}}, "e": null}',)], "text string"
    )
    paths = {"b": "$.a.b", "d": "$.a.c.d", "e": "$.e", "missing": "$.f.g"}
    assert with_json_paths(df, F.col("text"), paths).first()[1:] == (
        " x ",
        "4",
        None,
        None,
    )
    for invalid_paths in ({"x": "$.a[0]"}, {"x": "$.a", "y": "$.a.b"}):
        with pytest.raises(ValueError):
            with_json_paths(df, F.col("text"), invalid_paths)


def test_quoting_round_trips_through_sql_parser(spark):
    text = "it's a \\ `test`"
    data_type = StructType.fromDDL(
        "`a b` array<map<string, struct<`c,d`: decimal(6,2)>>>"
    )
    df = spark.sql(
        f"SELECT {literal(text)} AS {identifier(text)}, CAST(NULL AS {type_to_sql(data_type)})"
    )
    assert (df.columns[0], df.first()[0], df.schema[1].dataType) == (
        text,
        text,
        data_type,
    )


@pytest.mark.parametrize(
    ("html", "matches", "text"),
    [
        ("<SPAN ID=t>&nbsp;7&#32;</SPAN>", 1, "7"),
        ("<span id='t'><span>1</span>2</span>3", 1, "12"),
        ('<b id="t">first</b><b id="t">second</b>', 2, "first"),
        ('<b id="t">a<b id="t">b</b>c</b>', 2, "abc"),
        (
            '<!-- <b id="t">no</b> --><script>"<b id=t>no</b>"</script><b id="t">yes</b>',
            1,
            "yes",
        ),
        (
            '<i data-id="t" title="id=t >">no</i><i id="t_old">no</i><i id="T">no</i>',
            0,
            None,
        ),
        ('<p id="t">1<br>2<style>p{}</style>&lt;3</p>4', 1, "12<3"),
        ('<div><b id="t">unclosed</i></div>after', 1, "unclosed"),
        ('<input id="t">after', 1, ""),
        ('<b id="t"/>after', 1, ""),
        ('<b id="t">cut short', 1, "cut short"),
        (None, 0, None),
    ],
)
def test_find_elements(html, matches, text):
    assert find_elements(html, ["t"]) == [{"id": "t", "matches": matches, "text": text}]


def test_elements_by_id_finds_element_at_end_of_long_page(spark):
    page = "<p>filler</p>" * 20_000 + "<b id=t>end</b>"
    assert evaluate(
        spark, lambda x: elements_by_id(x, ["t", "u"])["text"], "string", [page]
    ) == [["end", None]]
