"""Test shard assignment against a global running sum over the sorted rows."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from metropanel.llm import queries
from metropanel.llm.sharding import stored_size, with_shards, write_shards
from tests.builders import make_df, sort_rows, largest_partition_share, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_extra_columns,
    make_numbered_documents,
    get_executed_plan,
)

SHARD_POSITION_COLUMNS = ("shard", "slot", "byte_offset")


def brute_force(rows, num_shards):
    total_size = sum(size for _, size in rows)
    offset = 0
    row_counts = Counter()
    assignments = []
    for doc_id, size in sort_rows(rows):
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        assignments.append((doc_id, size, shard, row_counts[shard], offset))
        row_counts[shard] += 1
        offset += size
    return assignments


@pytest.mark.parametrize(
    ("tasks", "shards", "unit"),
    [(1, 16, 1), (11, 16, 1), (8, 1, 1), (8, 100_000, 10**10)],
)
def test_shard_positions_match_running_sum_regardless_of_partitioning(
    configure, tasks, shards, unit
):
    configure("spark.sql.shuffle.partitions", str(tasks))
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 7, rng.randint(-500, 500)]), unit * rng.randint(1, 30))
        for _ in range(2000)
    ]
    rows.append((0, unit * 9000))
    sharded_df = with_shards(
        make_df("doc_id long, size long", rows), shards, col("size")
    )
    assert collect_sorted(
        sharded_df, "doc_id", "size", *SHARD_POSITION_COLUMNS
    ) == brute_force(rows, shards)


def test_edge_case_texts_are_sized_in_bytes_and_written_to_assigned_shards(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "é" * 1_000_000]
    sharded_df = with_shards(
        with_extra_columns(make_numbered_documents(texts)), 4, stored_size()
    )
    expected = brute_force(
        [(doc_id, len((text or "").encode()) + 1) for doc_id, text in enumerate(texts)],
        4,
    )
    assert_extra_columns_preserved(sharded_df, "shard", "slot")
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = collect_sorted(
        spark.read.parquet(str(tmp_path / "shards")),
        "doc_id",
        "text",
        *SHARD_POSITION_COLUMNS,
    )
    assert written_rows == [
        (doc_id, texts[doc_id], *position) for doc_id, _, *position in expected
    ]


def test_handles_null_or_nonpositive_sizes_and_empty_input():
    invalid_sizes_df = make_df("doc_id long, size long", [(1, None), (2, -4), (3, 0)])
    assert collect_sorted(
        with_shards(invalid_sizes_df, 4, col("size")), *SHARD_POSITION_COLUMNS
    ) == [(0, slot, 0) for slot in range(3)]
    assert (
        collect_sorted(with_shards(make_numbered_documents([]), 4, stored_size())) == []
    )


def test_single_shard_with_hot_key_avoids_partition_skew(spark, large_data_plans):
    skewed_df = spark.range(5000).select(
        lit(1).alias("doc_id"), col("id").cast("string").alias("text")
    )
    assert (
        largest_partition_share(
            with_shards(skewed_df, 1, stored_size(), ["doc_id", xxhash64("text")])
        )
        < 0.35
    )


def test_query_produces_balanced_shards_without_python_workers(spark, medium_data):
    texts = dict(
        spark.read.parquet(f"{medium_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force(
        [(doc_id, len(text.encode()) + 1) for doc_id, text in texts.items()], 16
    )
    result_df = queries.document_shards(spark, medium_data)
    assert collect_sorted(result_df) == [
        (
            doc_id,
            size,
            zlib.crc32(texts[doc_id].encode()),
            "bytes",
            shard,
            slot,
            None,
            offset,
        )
        for doc_id, size, shard, slot, offset in expected
    ]
    shard_sizes = [
        sum(size for _, size, shard, *_ in expected if shard == shard_id)
        for shard_id in range(16)
    ]
    assert all(
        abs(shard_size - sum(shard_sizes) / 16) < max(size for _, size, *_ in expected)
        for shard_size in shard_sizes
    )
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Arrow", "RDD")
    )
