"""Tests for stored tables: full overwrites, upserts, appends and database copies."""

from __future__ import annotations

import random
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from marketloom.session import SettingError, new_work_dir
from marketloom.sources import changing_tables
from marketloom.sources.changing_tables import BatchLog, KeyedTable
from marketloom.sources.schemas import UnknownTableError
from marketloom.sources.sql_names import NameTakenError
from marketloom.sources.tables import Table, Warehouse, find_tables
from tests.comparing import assert_rows_equal, collect_sorted_rows

SCHEMA = "key string, n bigint"


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for count in (1, 2):
        table.replace(spark.range(count))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 90, "broken").isNull()
    )
    with pytest.raises(Exception, match="broken"):
        table.replace(failing_df)
    assert table.read().count() == 2


def test_table_can_be_overwritten_from_itself(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    for _ in range(3):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(table.read()) == [(3,), (4,)]


def test_uncommitted_files_are_not_readable_as_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    spark.range(3).write.parquet(warehouse.table("torn").spare_location())
    with pytest.raises(UnknownTableError):
        warehouse.read("torn")


def test_rejects_path_traversal_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path)).table("../elsewhere")


def test_publish_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(RuntimeError):
        Warehouse(spark, str(tmp_path)).publish("someone_elses", spark.range(1))
    assert spark.table("someone_elses").count() == 3


def test_publish_handles_special_characters_in_path(spark, tmp_path):
    for count in (3, 4):
        Warehouse(spark, str(tmp_path / "it's 100% mine")).publish(
            "awkward", spark.range(count)
        )
        assert spark.table("awkward").count() == count


def test_publish_preserves_same_named_table_from_another_warehouse(spark, tmp_path):
    Warehouse(spark, f"{tmp_path}/theirs").publish("sales", spark.range(3))
    warehouse = Warehouse(spark, f"{tmp_path}/mine")
    with pytest.raises(NameTakenError):
        warehouse.publish("sales", spark.range(1))
    assert warehouse.table("sales").current() is None

    Warehouse(spark, new_work_dir(spark, "trial")).publish("sales", spark.range(2))
    assert spark.table("sales").count() == 2
    assert spark.table(f"{spark.catalog.currentDatabase()}.sales").count() == 3


def test_publish_supports_schema_and_partitioning_changes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish("changing", spark.range(1))
    for day, partition_by in enumerate([(), ["day"], ["day"], ()]):
        warehouse.publish(
            "changing", spark.range(1).withColumn("day", F.lit(day)), partition_by
        )
        assert collect_sorted_rows(spark.table("changing")) == [(0, day)]


def test_snapshot_remains_readable_after_three_overwrites(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    snapshot_df = table.read(table.replace(spark.range(2)))
    for _ in range(3):
        table.replace(spark.range(9))
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_merge_and_lookup_match_reference_dict(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(changing_tables, "BROADCAST_KEY_BYTES", broadcast_bytes)
    rng = random.Random(1)
    keys = [None, "", *"abcdef"]
    expected = {key: [0, 1] for key in keys[:5]}

    def flatten(groups):
        return [(key, n) for key, values in groups.items() for n in values]

    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(spark.createDataFrame(flatten(expected), SCHEMA).coalesce(1))
    for _ in range(4):
        changes = {
            key: rng.sample(range(9), rng.randrange(3)) for key in rng.sample(keys, 4)
        }
        changed_keys_df = spark.createDataFrame(
            [(key,) for key in changes], "key string"
        )
        table.merge(spark.createDataFrame(flatten(changes), SCHEMA), changed_keys_df)
        expected.update(changes)
        assert_rows_equal(table.read().collect(), flatten(expected))

    lookup_keys_df = spark.createDataFrame([(key,) for key in keys[:4]], "key string")
    expected_matches = [row for row in flatten(expected) if row[0] in keys[:4]]
    assert_rows_equal(table.lookup(lookup_keys_df).collect(), expected_matches)
    assert_rows_equal(
        spark.read.parquet(*table.read().inputFiles()).collect(), flatten(expected)
    )


def test_expired_lists_only_files_unreferenced_by_retained_versions(spark, tmp_path):
    plain = Table(spark, f"{tmp_path}/whole")
    keyed = KeyedTable(spark, f"{tmp_path}/a/b", ["id"])
    old_version, new_version = (plain.replace(spark.range(1)) for _ in range(2))
    keyed.replace(spark.range(100))
    files_before_merge = set(keyed.read().inputFiles())
    keyed.merge(spark.range(1))
    (replaced_file,) = files_before_merge - set(keyed.read().inputFiles())

    tables = list(find_tables(spark, str(tmp_path)))
    assert [table.expired(keep_seconds=3600) for table in tables] == [[], []]
    expired_paths = [
        Path(path) for table in tables for path in table.expired(keep_seconds=0)
    ]
    expired_files = {
        f"file://{file}" for path in expired_paths for file in path.rglob("*.parquet")
    }
    assert expired_files == {replaced_file, *plain.read(old_version).inputFiles()}
    assert (
        all(path.exists() for path in expired_paths)
        and plain.current().slot == new_version.slot
    )


def test_bucketed_copy_is_rebuilt_only_when_source_files_change(spark, tmp_path):
    source = Table(spark, f"{tmp_path}/source")
    for count in (1, 2):
        source.replace(spark.range(count))
        for _ in range(2):
            copy = KeyedTable.copy_of(source.read(), f"{tmp_path}/copy", "id")
        assert (
            copy.read().count()
            == Table(spark, f"{tmp_path}/copy").current().number
            == count
        )


def test_accumulate_is_idempotent_for_replayed_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    assert table.read().isEmpty()
    batches = [[("a", 1), (None, 2)], [("a", 10), ("b", 20)], [(None, 100)]]
    for batch_id in (0, 0, 1, 1, 2):
        batch_df = spark.createDataFrame(batches[batch_id], SCHEMA)
        table.accumulate(batch_df, [F.sum("n").alias("n")], batch_id)
    assert collect_sorted_rows(table.read()) == [(None, 102), ("a", 11), ("b", 20)]


def test_accumulate_and_lookup_avoid_redundant_scans(spark, scans_of, tmp_path):
    batch = Table(spark, f"{tmp_path}/batch")
    batch.replace(
        spark.createDataFrame([("a", 1), ("a", 1), ("", 5), (None, 7)], SCHEMA)
    )
    table = KeyedTable(spark, f"{tmp_path}/sums", ["key"], SCHEMA)

    def accumulate_batch(batch_id):
        table.accumulate(batch.read(), [F.sum("n").alias("n")], batch_id)

    accumulate_batch(0)
    assert scans_of(lambda: accumulate_batch(1), "batch", "sums") == [1, 2]
    assert scans_of(lambda: table.lookup(batch.read()).collect(), "batch", "sums") == [
        1,
        1,
    ]
    assert collect_sorted_rows(table.lookup(batch.read())) == [
        (None, 14),
        ("", 10),
        ("a", 4),
    ]
    assert table.lookup(batch.read().limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("years", "latest"),
    [
        ([], None),
        ([None], None),
        ([None, 2021, 2023, 2022], 2023),
        ([None, -7, -5], -5),
    ],
)
def test_latest_timestamp_ignores_nulls(spark, tmp_path, years, latest):
    table = KeyedTable(spark, str(tmp_path), ["year"], month_of="time")
    years_df = spark.createDataFrame(zip(years), "year int")
    table.replace(
        years_df.withColumn("time", F.expr("make_timestamp_ntz(year, 6, 1, 0, 0, 0)"))
    )
    stored_df, latest_timestamp = table.read_with_latest()
    assert stored_df.count() == len(years)
    assert collect_sorted_rows(spark.range(1).select(F.year(latest_timestamp))) == [
        (latest,)
    ]


def test_latest_timestamp_skips_earlier_month_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], month_of="day")
    table.replace(spark.range(1, 3).selectExpr("id", "make_date(2023, id, 1) AS day"))
    # Deliberately corrupt January's file so that scanning it would fail.
    min(tmp_path.rglob("*.parquet")).write_bytes(b"made unreadable for the test")
    latest = table.read_with_latest()[1]
    assert collect_sorted_rows(spark.range(1).select(F.month(latest))) == [(2,)]


def test_batch_log_append_is_idempotent_for_replayed_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint")
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.append(spark.range(batch_id, 2), batch_id)
    assert collect_sorted_rows(log.read()) == [(0,), (1,), (1,)]
