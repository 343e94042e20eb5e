"""Near-duplicate detection using SimHash, with a byte-position inverted index and count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. Fingerprints are indexed
by (position, byte). Pairs that share at least that many posting lists become candidates and are verified by their
Hamming distance.

A global index would have 1/256 of the corpus in every posting list, so the index is sharded. An *anchor* is a small
set of byte positions, chosen so that any ``8 - d`` positions contain a complete anchor. A shard holds the
fingerprints that match on one anchor. Every near-duplicate pair therefore shares at least one shard, where the
anchor bytes already count as matches.

Identical fingerprints are indexed once. Shards skewed by near-duplicates are split using longer anchors, which
bounds the work per fingerprint regardless of group size. Each shard is then hash-partitioned into a few blocks. Each
pair of blocks forms a *tile*, which emits only enough edges to connect its components. The result is exact.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    format_string,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from metropanel.llm.columns import (
    document_key,
    map_values,
    temp_column_name,
    utf8_bytes,
)
from metropanel.llm.components import connected_components, union_components
from metropanel.llm.shingles import shingles
from metropanel.operators.skew import join_lookup
from metropanel.scratch import materialize
from metropanel.session import get_shuffle_partitions

HASH_SEED = 42
BYTE_POSITIONS = range(8)
# Number of guaranteed matching bytes checked by the count filter; the anchor covers the rest.
TALLIED_BYTES = 2
HASH_BATCH_SIZE = 1 << 15
PROBE_BATCH_SIZE = 128
# A fingerprint is shuffled once per block in its shard. Above this limit, splitting the shard is cheaper.
MAX_BLOCKS = 8
SHARD_KEY = ["anchor", "shard"]


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null texts and texts without words have fingerprint zero and are matched like any other. Duplicate rows are
    preserved. Null ids sort last, so ``component_id`` is null only if every id in the group is null. The text
    column is scanned once and never shuffled, and only the id and text columns are read.
    """
    grouped = _assign_duplicate_groups(
        documents, shingle_words, max_distance, id_column, text
    )
    return grouped.select(
        col("id").alias(id_column),
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties between different texts with the same id are broken by text hash.
    """
    grouped = _assign_duplicate_groups(
        documents, shingle_words, max_distance, id_column, text
    )
    # Use top-level columns for the join key so that dropDuplicates can reuse the join's shuffle.
    join_keys = [temp_column_name(), temp_column_name()]
    doc_key = document_key(id_column, text)
    canonical_keys = (
        grouped.where(col("document") == col("first.document"))
        .select("document.*")
        .toDF(*join_keys)
    )
    keyed = documents.withColumns(
        {join_keys[0]: doc_key["id"], join_keys[1]: doc_key["text"]}
    )
    return (
        keyed.join(materialize(canonical_keys), join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """Return the SimHash of a text column as a long. A bit is set if more than half of the shingle hashes set it.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts.
    """
    return map_values(
        partial(_simhash, shingle_words=shingle_words), utf8_bytes(text), "long"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = 2048
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct fingerprints into their near-duplicate components.

    A task holds two blocks of about ``block_size`` fingerprints at a time. Block size does not affect the components.
    """
    if max_distance not in BYTE_POSITIONS:
        raise ValueError(
            "Fingerprints are sure to share a byte only at a distance of 0 to 7 bits."
        )
    postings = shard_fingerprints(fingerprints, max_distance, MAX_BLOCKS * block_size)
    value = col("fingerprint")
    num_blocks = ceil(col("count") / block_size)
    with_blocks = postings.withColumn("own", pmod(xxhash64(value), num_blocks))
    replicated = with_blocks.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    )
    is_probe = col("own") <= col("other")
    with_tiles = replicated.withColumn(
        "tile",
        array("depth", *SHARD_KEY, least("own", "other"), greatest("own", "other")),
    )
    # Tiles are small but CPU-intensive, so set the partition count explicitly to prevent size-based coalescing.
    repartitioned = with_tiles.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "tile"
    )
    tiles = repartitioned.groupBy("tile").agg(
        F.min("anchor").alias("anchor"),
        collect_list(when(is_probe, value)).alias("probes"),
        collect_list(when(~is_probe, value)).alias("indexed"),
        bool_and(col("own") == col("other")).alias("one_block"),
    )
    tile = struct("anchor", "probes", "indexed", "one_block")
    edges = map_values(
        partial(_find_tile_edges, max_distance=max_distance),
        tile,
        "array<struct<a: long, b: long>>",
    )
    return tiles.select(edges.alias("links")).select(inline("links"))


def shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_shard_size: int
) -> DataFrame:
    """Return one row per distinct ``fingerprint`` and shard, with the shard's ``count``, omitting singleton shards.

    Shards are keyed by ``depth``, ``anchor`` (a bitmask) and ``shard`` (the masked bits), and every near-duplicate
    pair shares at least one. They are split until none exceeds ``max(max_shard_size, 2 ** max_distance)``
    fingerprints. This takes few iterations, since at most ``2 ** n`` fingerprints match on all but ``n`` bits.
    """
    masks = array(
        *(
            lit(_byte_mask(anchor)).cast("long")
            for anchor in choose_anchors(max_distance)
        )
    )
    is_oversized = col("count") > max(max_shard_size, 2**max_distance)
    postings = _build_postings(fingerprints, masks)
    levels = []
    while True:
        sizes = materialize(
            postings.groupBy(*SHARD_KEY).count().where(col("count") > 1)
        )
        levels.append(
            join_lookup(postings, sizes.where(~is_oversized), SHARD_KEY).withColumn(
                "depth", lit(len(levels))
            )
        )
        if sizes.where(is_oversized).isEmpty():
            return reduce(DataFrame.unionByName, levels)
        oversized = materialize(
            sizes.where(is_oversized).select(
                *SHARD_KEY, _extend_anchor(max_distance).alias("longer")
            )
        )
        postings = materialize(
            _build_postings(
                join_lookup(postings, oversized, SHARD_KEY), col("longer")
            ).distinct()
        )


def choose_anchors(max_distance: int) -> list[tuple[int, ...]]:
    """Return a few sets of byte positions such that every near-duplicate pair fully matches on at least one set.

    The eight positions are partitioned into groups. Two fingerprints that match on fewer than ``anchor_size``
    positions in every group have too few matching bytes to be near-duplicates.
    """
    min_matching_bytes = len(BYTE_POSITIONS) - max_distance
    anchor_size = max(min_matching_bytes - TALLIED_BYTES, 0)
    num_groups = (min_matching_bytes - 1) // (anchor_size - 1) if anchor_size > 1 else 1
    return [
        anchor
        for group in range(num_groups)
        for anchor in combinations(BYTE_POSITIONS[group::num_groups], anchor_size)
    ]


def _assign_duplicate_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text: str,
) -> DataFrame:
    """Return each row's ``id``, ``document`` key and ``fingerprint``, with its group's canonical row as ``first``."""
    fingerprinted = materialize(
        documents.select(
            col(id_column).alias("id"),
            document_key(id_column, text).alias("document"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("id").isNull().alias("unnamed"), "id", "document")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct.join(components, "fingerprint")
    canonical_rows = materialize(
        members.groupBy("leader").agg(F.min("first").alias("group_first"))
    )
    resolved = distinct.join(
        join_lookup(components, canonical_rows, ["leader"]), "fingerprint", "left"
    )
    lookup = materialize(
        resolved.select("fingerprint", coalesce("group_first", "first").alias("first"))
    )
    return join_lookup(fingerprinted, lookup, ["fingerprint"])


def _simhash(text: bytes, shingle_words: int) -> int:
    hashes = map(
        xxhash.xxh64_intdigest,
        shingles(text.lower().split(), shingle_words),
        repeat(HASH_SEED),
    )
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_hashes).tobytes(), "little", signed=True
    )


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(0xFF * (position in positions) for position in BYTE_POSITIONS),
        "little",
        signed=True,
    )


def _build_postings(fingerprints: DataFrame, masks: Column) -> DataFrame:
    anchored = fingerprints.select("fingerprint", explode(masks).alias("anchor"))
    return anchored.withColumn("shard", col("fingerprint").bitwiseAND(col("anchor")))


def _extend_anchor(max_distance: int) -> Column:
    """Extend ``anchor`` with each of ``max_distance + 1`` groups of free bits. Near-duplicates match on at least one."""
    anchor = col("anchor")
    num_groups = max_distance + 1
    bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    free_bits = F.filter(bits, lambda bit: anchor.bitwiseAND(bit) == 0)

    def extend_with_group(group: int) -> Column:
        group_bits = F.filter(free_bits, lambda _, i: i % num_groups == group)
        return aggregate(group_bits, anchor, lambda mask, bit: mask.bitwiseOR(bit))

    return array(*map(extend_with_group, range(num_groups)))


def _find_tile_edges(tile: dict, max_distance: int) -> list[tuple[int, int]]:
    """Return a minimal edge list connecting the near-duplicate pairs across two blocks, or within one.

    Blocks are sorted to make task retries deterministic. Mixing partial output from attempts that chose different
    edges could leave a component disconnected.
    """
    probes = np.sort(np.array(tile["probes"], "<i8"))
    indexed = probes if tile["one_block"] else np.sort(np.array(tile["indexed"], "<i8"))
    nodes = probes if tile["one_block"] else np.append(probes, indexed)
    roots = np.arange(len(nodes))
    for probe_indices, match_indices in _find_near_pairs(
        probes, indexed, tile["anchor"], max_distance
    ):
        union_components(
            roots, probe_indices, match_indices + len(nodes) - len(indexed)
        )
    return [
        edge
        for edge in zip(nodes[roots].tolist(), nodes.tolist())
        if edge[0] != edge[1]
    ]


def _find_near_pairs(
    probes: np.ndarray, indexed: np.ndarray, anchor: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of near-duplicate pairs in the two blocks, one batch of probes at a time.

    The count filter uses only bytes not fully covered by the anchor. Each posting list is a row of 0/1 flags,
    so summing a probe's rows gives its match counts.
    """
    free_positions = np.array(
        [position for position in BYTE_POSITIONS if ~anchor >> 8 * position & 0xFF]
    )

    def get_posting_keys(values: np.ndarray) -> np.ndarray:
        return (
            256 * free_positions[:, None]
            + values.view(np.uint8).reshape(-1, 8).T[free_positions]
        )

    index = np.zeros((256 * len(BYTE_POSITIONS), len(indexed)), np.uint8)
    index[get_posting_keys(indexed), np.arange(len(indexed))] = 1
    for start in range(0, len(probes), PROBE_BATCH_SIZE):
        batch = probes[start : start + PROBE_BATCH_SIZE]
        match_counts = index[get_posting_keys(batch)].sum(axis=0, dtype=np.uint8)
        candidates = np.flatnonzero(match_counts >= len(free_positions) - max_distance)
        distances = np.bitwise_count(
            (batch[:, None] ^ indexed).take(candidates).view(np.uint64)
        )
        rows, columns = np.divmod(
            candidates.compress(distances <= max_distance), len(indexed)
        )
        yield start + rows, columns
