"""Tests for atomic table writes."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, raise_error, upper, when

from metropanel.warehouse import table as table_module
from metropanel.warehouse.layout import Layout, Part
from metropanel.warehouse.table import Table
from tests.builders import Stopped, make_df, sort_rows, collect_sorted


def make_key_value_df(*rows):
    return make_df("key int, value string", rows)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def divided(spark, tmp_path, monkeypatch):
    """Create a table with two `kind` segments and 2,000 keys, large enough to span multiple buckets."""
    monkeypatch.setattr(table_module, "BUCKET_BYTES", 10_000)
    table = Table(
        spark, str(tmp_path / "divided"), Layout(segment_by="kind", bucket_by="key")
    )
    keys_df = spark.range(0, 2000, numPartitions=1).selectExpr(
        "int(id) AS key", "md5(string(id)) AS value"
    )
    table.replace(keys_df.withColumn("kind", explode(lit(["house", ""]))))
    return table


def test_missing_table_has_zero_count_and_raises_on_read(table):
    assert table.count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()


def test_self_overwrite_preserves_earlier_read_snapshots(table):
    snapshot_df = table.replace(make_key_value_df((1, "a")))
    table.replace(table.read().withColumn("value", upper("value")))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [(1, "a")],
        [(1, "A")],
    )


def test_partial_write_failure_leaves_table_unchanged(spark, table):
    table.replace(make_key_value_df((1, "a")))
    failing_col = when(col("id") < 7, "fine").otherwise(raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        table.append(
            spark.range(8).select(
                col("id").cast("int").alias("key"), failing_col.alias("value")
            )
        )
    assert collect_sorted(table.read()) == [(1, "a")]


def test_crash_before_commit_preserves_existing_rows(table, monkeypatch):
    def simulate_crash(*_):
        raise Stopped

    table.replace(make_key_value_df((1, "a")))
    monkeypatch.setattr(Table, "_commit", simulate_crash)
    with pytest.raises(Stopped):
        table.replace(make_key_value_df((2, "b")))
    assert collect_sorted(table.read()) == [(1, "a")]
    assert len(table.unused_folders()) == 1


def test_concurrent_write_conflict_fails_and_preserves_first_commit(table):
    table.replace(make_key_value_df((1, "a")))
    with pytest.raises(FileExistsError):
        table.replace(
            make_key_value_df((2, "slow")),
            check=lambda _: table.append(make_key_value_df((3, "fast"))),
        )
    assert collect_sorted(table.read()) == [(1, "a"), (3, "fast")]


def test_empty_append_or_upsert_creates_no_new_version(table):
    table.append(make_key_value_df((1, "a")))
    table.append(make_key_value_df())
    table.upsert(make_key_value_df(), ["key"])
    assert (table.version().number, table.unused_folders()) == (1, [])


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(segment_by="key", bucket_by="key")]
)
def test_mixed_appends_and_upserts_match_in_memory_model(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(table_module, "MOST_APPENDS", 3)
    monkeypatch.setattr(table_module, "BUCKET_BYTES", 600)
    table = Table(spark, str(tmp_path / "table"), layout)
    rng, keys, expected = random.Random(3), [None, 1, 2, 3, 4], []
    for step, operation in enumerate("aaaauuuuauu"):
        written_keys, deleted_key = rng.sample(keys, 2), rng.choice(keys)
        rows = [(key, f"write {step}") for key in written_keys]
        if operation == "a":
            table.append(make_key_value_df(*rows))
        else:
            table.upsert(
                make_key_value_df(*rows),
                ["key"],
                clear=make_key_value_df((deleted_key, None)),
            )
            expected = [
                row for row in expected if row[0] not in (*written_keys, deleted_key)
            ]
        expected += rows
        assert collect_sorted(table.read()) == sort_rows(expected)
        assert max(Counter(part.place for part in table.parts()).values()) <= 3
    assert collect_sorted(
        spark.read.parquet(table.compact()), "key", "value"
    ) == sort_rows(expected)


def test_upsert_rewrites_only_affected_part(divided):
    original_parts = set(divided.parts())
    divided.upsert(
        make_df("key int, value string, kind string", [(7, "new", "house")]),
        ["key", "kind"],
    )
    (replaced_part,) = original_parts - set(divided.parts())
    assert len(original_parts) == len(divided.parts()) > 8
    assert divided.unused_folders() == [replaced_part.path]
    assert (divided.count(), divided.read().where("value = 'new'").count()) == (4000, 1)


def test_read_after_upsert_prunes_segments_without_shuffle_or_join(
    divided, large_data_plans
):
    divided.upsert(
        make_df("key int, value string, kind string", [(7, "new", "")]), ["key", "kind"]
    )
    houses_df = divided.read().where("kind = 'house'")
    plan = houses_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert (houses_df.count(), 2 * len(houses_df.inputFiles())) == (
        2000,
        len(divided.parts()),
    )


def test_read_prunes_buckets_regardless_of_key_integer_type(divided):
    pruned_df = divided.read(near=make_df("key bigint", [(7,)]))
    assert len(pruned_df.inputFiles()) == 2
    assert collect_sorted(pruned_df.where("key = 7"), "kind") == [("",), ("house",)]


def test_upsert_key_must_include_partition_columns(divided):
    with pytest.raises(ValueError, match="must include"):
        divided.upsert(divided.read(), ["key"])


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table):
    table.append(make_key_value_df((1, "a")))
    table.append(make_df("key int, note string", [(2, "new")]))
    assert collect_sorted(table.read()) == [(1, "a", None), (2, None, "new")]
    with pytest.raises(TypeError, match="stored as int"):
        table.append(make_df("key string", [("3",)]))


def test_initial_source_files_are_never_modified(table, tmp_path):
    source_dir = tmp_path / "original"
    make_key_value_df((1, "a"), (2, "b")).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    table.start_from(make_key_value_df().schema, [Part(str(source_dir))])
    table.upsert(make_key_value_df((1, "z")), ["key"])
    table.compact()
    assert collect_sorted(table.read()) == [(1, "z"), (2, "b")]
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_table_is_readable_after_move(spark, table, tmp_path):
    table.replace(make_key_value_df((1, "a")))
    new_path = Path(table.location).rename(tmp_path / "another place")
    assert collect_sorted(Table(spark, str(new_path)).read()) == [(1, "a")]
