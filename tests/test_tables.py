"""Tests for Parquet tables: exactly-once writes, streaming reads, compaction and file cleanup."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, at, collect_rows
from weirhouse.frames import create_small_df
from weirhouse.operators.merge import MergeRule
from weirhouse.streaming.query import await_queries_or_raise, start
from weirhouse.tables.base import Batch
from weirhouse.tables.lakehouse import Lakehouse
from weirhouse.tables.tail import parse_byte_size

COLUMNS = "id int, day string"


@pytest.fixture
def table(lakehouse):
    return lakehouse.create(
        "db.events", StructType.fromDDL(COLUMNS), ["day"], comment="It's a test"
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, COLUMNS)


def reopen_table(lakehouse, name="db.events"):
    """Open the table in a new Spark session to simulate an application restart."""
    return Lakehouse(
        lakehouse.spark.newSession(), lakehouse.root, prefix=lakehouse.prefix
    ).open(name)


def read_new_rows(lakehouse, table, checkpoint="tail", **options):
    """Stream all available rows since the checkpoint and return them sorted."""
    received = []
    stream = table.tail(lakehouse.path(checkpoint), **options)
    await_queries_or_raise(
        start(
            lakehouse,
            stream,
            lambda batch_df, _: received.extend(collect_rows(batch_df)),
            "tail",
            checkpoint,
        )
    )
    return sorted(received, key=repr)


def fail_on_call(monkeypatch, target, method, call_number):
    original = getattr(target, method)
    calls = count(1)

    def wrapper(*args):
        if next(calls) == call_number:
            raise OSError("made-up outage")
        return original(*args)

    monkeypatch.setattr(target, method, wrapper)


def test_declaring_existing_table_preserves_rows_and_metadata(lakehouse, table, rows):
    table.append(rows((1, "a")))
    lakehouse.declare("db.events", StructType.fromDDL("other int"))
    metadata = lakehouse.describe("db.events")
    assert (metadata.column_types, metadata.partition_by) == (
        {"id": "int", "day": "string"},
        ["day"],
    )
    assert metadata.details["Comment"] == "It's a test" and lakehouse.table_names(
        "db"
    ) == ["events"]
    assert_same_rows(lakehouse.spark.sql(f"SELECT * FROM {table.name}"), [(1, "a")])


def test_recreating_dropped_table_warns_that_it_starts_empty(
    lakehouse, table, rows, caplog
):
    table.append(rows((1, "a")))
    lakehouse.drop("db.events")
    assert (
        lakehouse.create("db.events", table.schema).read().isEmpty()
        and "starts empty" in caplog.text
    )


def test_rejects_invalid_names_and_unknown_columns(lakehouse, table, rows):
    with pytest.raises(ValueError, match="name"):
        lakehouse.open("db.a`; DROP TABLE b")
    with pytest.raises(ValueError, match="no column extra"):
        table.append(rows((1, "a")).withColumn("extra", F.lit(1)))


def test_batch_append_is_idempotent_per_stream(table, rows):
    for batch in (Batch("north", 0), Batch("north", 0), Batch("south", 0)):
        table.append(rows((1, "a")), batch)
    assert_same_rows(table.read(), [(1, "a")] * 2)


@pytest.mark.parametrize("failing_move", [1, 2, 4, 5])
def test_interrupted_append_recovers_after_restart(
    lakehouse, table, rows, monkeypatch, failing_move
):
    table.append(rows((0, "a")))
    batch = [(1, "a"), (2, "b"), (3, "c")]
    fail_on_call(monkeypatch, table.storage, "move", failing_move)
    with pytest.raises(OSError):
        table.append(rows(*batch), Batch("stream", 1))
    rows_before_restart = read_new_rows(lakehouse, table)

    reopened = reopen_table(lakehouse)
    reopened.compact()
    reopened.append(rows(*batch), Batch("stream", 1))
    assert_same_rows(reopened.read(), [(0, "a"), *batch])
    assert sorted(rows_before_restart + read_new_rows(lakehouse, reopened)) == [
        (0, "a"),
        *batch,
    ]


def test_interrupted_overwrite_is_not_applied_twice(
    lakehouse, table, rows, monkeypatch
):
    table.append(rows((1, "a"), (2, "b"), (3, "c")))
    fail_on_call(monkeypatch, table.partitions, "relocate", 2)
    with pytest.raises(OSError):
        table.overwrite(
            table.read().withColumn("id", F.col("id") + 10), Batch("stream", 1)
        )
    reopened = reopen_table(lakehouse)
    reopened.overwrite(
        reopened.read().withColumn("id", F.col("id") + 10), Batch("stream", 1)
    )
    assert_same_rows(reopened.read(), [(11, "a"), (12, "b"), (13, "c")])


def test_partition_overwrite_preserves_files_in_other_partitions(table, rows):
    table.append(rows((1, "a"), (2, "b"), (3, "c")))
    original_files = table.read().where("day = 'c'").inputFiles()
    table.overwrite(rows((4, "a"), (5, "d")), where="day != 'c'")
    assert_same_rows(table.read(), [(4, "a"), (3, "c"), (5, "d")])
    assert table.read().where("day = 'c'").inputFiles() == original_files


def test_partition_predicate_rejects_non_partition_column(table, rows):
    table.append(rows((1, "a"), (2, "a")))
    with pytest.raises(AnalysisException):
        table.delete_partitions("id = 1")


@pytest.mark.parametrize("small_table_bytes", [2**30, -1])
def test_merge_rewrites_only_matched_partitions(table, rows, small_table_bytes):
    table.small_table_bytes = small_table_bytes
    table.append(rows((1, "a"), (2, "b"), (3, "b"), (4, "c")))
    [original_file] = table.read().where("day = 'c'").inputFiles()
    table.merge(rows((1, "c"), (2, "d"), (5, "c")), MergeRule.upsert(["id"]))
    table.merge(rows((5, "e"), (6, "e")), MergeRule.insert_only(["id"]))
    assert_same_rows(
        table.read(), [(1, "c"), (2, "d"), (3, "b"), (4, "c"), (5, "c"), (6, "e")]
    )
    assert original_file in table.read().inputFiles()


def test_merge_into_table_bucketed_by_key_rewrites_one_bucket(spark, lakehouse):
    initial_df = spark.range(40).selectExpr(
        "id", "'old' AS note", "pmod(xxhash64(id), 4) AS bucket"
    )
    table = lakehouse.replace("db.bucketed", initial_df, ["bucket"])
    original_folders = table.folders()
    table.merge(
        initial_df.where("id = 7").withColumn("note", F.lit("new")),
        MergeRule.upsert(["id", "bucket"]),
    )
    assert len(original_folders.items() - table.folders().items()) == 1
    assert_same_rows(
        table.read().select("id", "note"),
        [(key, "new" if key == 7 else "old") for key in range(40)],
    )


@pytest.mark.parametrize("partition_by", [["day"], []])
def test_tail_reads_each_row_exactly_once_regardless_of_start_time(
    lakehouse, rows, partition_by
):
    table = lakehouse.create("db.events", StructType.fromDDL(COLUMNS), partition_by)
    assert read_new_rows(lakehouse, table, "early") == []
    table.append(rows((1, "a")))
    assert read_new_rows(lakehouse, table, "early") == [(1, "a")]
    table.append(rows((2, "a"), (3, "b")))
    table.compact()
    assert read_new_rows(lakehouse, table, "early") == [(2, "a"), (3, "b")]
    assert read_new_rows(lakehouse, table, "after_compaction") == [
        (1, "a"),
        (2, "a"),
        (3, "b"),
    ]
    table.remove_replaced_files(timedelta(0))
    assert read_new_rows(lakehouse, table, "after_clean_up") == [
        (1, "a"),
        (2, "a"),
        (3, "b"),
    ]
    table.append(rows((4, "a")))
    table.compact()
    for checkpoint in ("early", "after_compaction", "after_clean_up"):
        assert read_new_rows(lakehouse, table, checkpoint) == [(4, "a")]


def test_recreated_partition_excludes_deleted_rows(lakehouse, table, rows):
    table.append(rows((1, "a"), (2, "b")))
    table.delete_partitions("day < 'b'")
    table.append(rows((3, "a")))
    assert_same_rows(table.read(), [(2, "b"), (3, "a")])
    assert read_new_rows(lakehouse, table) == [(2, "b"), (3, "a")]


def test_replay_filters_by_commit_time_and_rejects_deleted_commits(
    spark, lakehouse, table
):
    archive_df = create_small_df(
        spark,
        [(hour, "a", at(hours=hour)) for hour in range(3)],
        f"{COLUMNS}, committed timestamp",
    )
    table.append_commits(archive_df, "committed")
    table.compact()
    assert read_new_rows(lakehouse, table, "first", since=at(hours=1)) == [
        (1, "a"),
        (2, "a"),
    ]
    table.remove_replaced_files(timedelta(0))
    assert (
        read_new_rows(lakehouse, table, "first", since=at(hours=1))
        == read_new_rows(lakehouse, table, "first")
        == []
    )
    with pytest.raises(ValueError, match="cannot be replayed"):
        read_new_rows(lakehouse, table, "second", since=at(hours=1))


def test_partition_values_with_special_characters_and_nulls(spark, lakehouse):
    places = ["a/b", "50%", "x=y", "it's", "Old+Älby, {b}", "*", " ", None]
    values = [(0, place, day) for place in places for day in (date(2025, 3, 3), None)]
    df = create_small_df(spark, values, "id int, place string, day date")
    table = lakehouse.replace("db.places", df, ["place", "day"])
    table.append(df)
    table.compact()
    assert len(table.read().inputFiles()) == len(values)
    assert read_new_rows(lakehouse, table) == sorted(values * 2, key=repr)
    table.merge(
        df.withColumn("id", F.lit(1)).dropna(), MergeRule.upsert(["place", "day"])
    )
    table.delete_partitions("day IS NULL")
    table.remove_replaced_files(timedelta(0))
    assert_same_rows(
        table.read(),
        [(int(place is not None), place, date(2025, 3, 3)) for place in places] * 2,
    )


def test_failed_compaction_preserves_all_rows(table, rows, monkeypatch):
    for _ in range(2):
        table.append(rows((1, "a"), (2, "b")))
    fail_on_call(monkeypatch, table.partitions, "relocate", 2)
    with pytest.raises(OSError):
        table.compact()
    table.remove_replaced_files(timedelta(0))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")] * 2)


def test_concurrent_writers_do_not_lose_rows(table, rows):
    def write(writer_id):
        for day in "abc":
            table.append(rows((writer_id, "a"), (writer_id, day)))
            table.compact()

    with ThreadPoolExecutor() as pool:
        list(pool.map(write, range(3)))
    assert_same_rows(
        table.read(), [(writer_id, day) for writer_id in range(3) for day in "aaaabc"]
    )


def test_new_partition_is_written_with_no_shuffle_and_one_rename(
    spark, table, monkeypatch
):
    fail_on_call(monkeypatch, table.storage, "move", 2)
    table.append(spark.range(0, 20, 1, 5).selectExpr("int(id)", "'a' AS day"))
    assert len(table.read().inputFiles()) == 5


@pytest.mark.parametrize("change", ["merge", "insert"])
def test_existing_tail_fails_on_updates_and_external_inserts(
    spark, lakehouse, table, rows, change
):
    table.append(rows((1, "a")))
    assert read_new_rows(lakehouse, table) == [(1, "a")]
    table.merge(rows((2, "a")), MergeRule.upsert(["id"]))
    assert read_new_rows(lakehouse, table) == [(2, "a")]
    if change == "merge":
        table.merge(rows((1, "a"), (3, "a")), MergeRule.upsert(["id"]))
    else:
        spark.sql(f"INSERT INTO {table.name} VALUES (3, 'a')")
    with pytest.raises(StreamingQueryException, match="new checkpoint"):
        read_new_rows(lakehouse, table)


def test_stale_updates_do_not_rewrite_files(spark, lakehouse):
    initial_df = spark.range(20).selectExpr("id", "5 AS revision", "id % 4 AS bucket")
    table = lakehouse.replace("db.revised", initial_df, ["bucket"])
    files = sorted(table.read().inputFiles())
    table.merge(
        initial_df.withColumn("revision", F.lit(4)),
        MergeRule.upsert(["id"], {"revision": False}),
    )
    assert sorted(table.read().inputFiles()) == files


def test_failed_replace_preserves_original_table(lakehouse, table, rows):
    table.append(rows((1, "a")))
    with pytest.raises(Exception, match="made-up failure"):
        lakehouse.replace(
            "db.events",
            table.read().selectExpr("int(raise_error('made-up failure')) AS other"),
        )
    assert lakehouse.table_names("db") == ["events"]
    assert_same_rows(
        lakehouse.replace(
            "db.events", table.read().selectExpr("id * 2.5D AS other")
        ).read(),
        [(2.5,)],
    )


def test_externally_created_table_is_writable(spark, lakehouse, table, rows):
    rows((1, "a")).write.saveAsTable(lakehouse.catalog_name("db.by_hand"))
    existing_table = lakehouse.open("db.by_hand")
    existing_table.append(rows((2, "b")))
    with pytest.raises(ValueError, match="other tools"):
        read_new_rows(lakehouse, existing_table)
    existing_table.merge(rows((2, "c")), MergeRule.upsert(["id"]))
    assert read_new_rows(lakehouse, reopen_table(lakehouse, "db.by_hand")) == [
        (1, "a"),
        (2, "c"),
    ]


@pytest.mark.parametrize("appended", [[], [(0, "a")]])
def test_new_tail_fails_on_rows_inserted_by_plain_sql(
    spark, lakehouse, table, rows, appended
):
    table.append(rows(*appended))
    spark.sql(f"INSERT INTO {table.name} VALUES (1, 'a')")
    with pytest.raises(ValueError, match="other tools"):
        read_new_rows(lakehouse, table)


def test_managed_table_files_are_never_deleted(spark, lakehouse, table, rows):
    rows((1, "a"), (2, "b")).write.partitionBy("day").saveAsTable(
        lakehouse.catalog_name("db.managed")
    )
    managed = lakehouse.open("db.managed")
    files = managed.read().inputFiles()
    managed.delete_partitions("day = 'a'")
    with pytest.raises(ValueError, match="managed"):
        lakehouse.drop("db.managed")
    with pytest.raises(ValueError, match="managed"):
        lakehouse.replace("db.managed", rows((3, "c")))
    assert spark.read.parquet(*files).count() == 2
    assert_same_rows(managed.read(), [(2, "b")])


def test_scratch_lakehouse_drops_only_its_own_databases(spark, lakehouse, table, rows):
    other = Lakehouse.scratch(spark)
    other.replace("db.events", rows((1, "a")))
    other._forget_scratch_databases()
    assert lakehouse.exists("db.events") and not other.exists("db.events")


def test_parse_byte_size():
    assert [parse_byte_size(size) for size in ("7", "2k", " 512M ", "1gb")] == [
        7,
        2048,
        512 * 2**20,
        2**30,
    ]
    with pytest.raises(ValueError):
        parse_byte_size("lots")
