"""Detect short benchmark items inside long documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's distinct word shingles that appear in a document. Jaccard similarity is
tiny even when containment is 1, so equal-length signatures on both sides would miss the match. Instead, only items
are sketched, using their smallest shingle hashes, and each document probes the sketches with all of its hashes.

Items are bucketed by size into powers of two. Each bucket uses the shortest sketch that guarantees
``MIN_GUARANTEED_MATCHES`` matching hashes in a containing document, given how many shingles of the bucket's largest
item may be missing. There are therefore no false negatives, regardless of document length. Candidates are then
verified against the exact shingles.
"""

import string

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    element_at,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    log2,
    pmod,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
)

from metropanel.llm.columns import (
    document_key,
    map_values,
    utf8_bytes,
    join_document_results,
)
from metropanel.llm.shingles import shingles
from metropanel.operators.skew import join_lookup
from metropanel.scratch import materialize

MIN_GUARANTEED_MATCHES = 3
# The Bloom filter's size in 64-bit words scales with the index, up to 16 MB. Overfilling only adds false positives.
BLOOM_WORDS_PER_HASH = 8
MOST_FILTER_WORDS = 1 << 21
# Offsets of the three 6-bit fields in a hash that select which bits to set in a filter word.
BLOOM_BIT_OFFSETS = (24, 30, 36)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def with_contamination(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Flag a document as ``contaminated`` if its containment of any item is at least ``threshold``.

    Also adds ``n_items``, the sorted ``item_ids`` and their maximum ``containment`` (0 if none match). Case and ASCII
    punctuation are ignored. A text shorter than a shingle is treated as one shingle, so such an item matches only a
    document with exactly the same words. Null texts and texts without words match nothing. Duplicate items count
    once, and items with a null id set the flag but are not listed.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            "The threshold is a share of an item's shingles: above 0 and at most 1."
        )
    unique_items = materialize(
        _key_by_document(items, item_id, item_text)
        .toDF("item", "item_id", "item_text")
        .dropDuplicates(["item"])
    )
    index = materialize(_build_sketch_index(unique_items, threshold, shingle_words))
    filtered_documents = materialize(
        _bloom_filter_documents(
            _key_by_document(documents, id_column, text), index, shingle_words
        )
    )

    probes = filtered_documents.select("document", explode("hashes").alias("hash"))
    match_counts = (
        join_lookup(probes, index, ["hash"])
        .groupBy("document", "item", "least_matches")
        .count()
    )
    candidates = materialize(
        match_counts.where(col("count") >= col("least_matches")).select(
            "document", "item"
        )
    )
    scored = _compute_containment(
        filtered_documents,
        join_lookup(candidates, unique_items, ["item"]),
        shingle_words,
    )

    matches_by_document = scored.where(col("containment") >= threshold).groupBy(
        "document"
    )
    results = matches_by_document.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    item_ids = coalesce("item_ids", array())
    return join_document_results(
        documents, materialize(results), id_column, text
    ).withColumns(
        {
            "contaminated": col("containment").isNotNull(),
            "n_items": size(item_ids),
            "item_ids": item_ids,
            "containment": coalesce("containment", lit(0.0)),
        }
    )


def add_item_remnants(
    items: DataFrame, min_words: int = 8, item_text: str = "text"
) -> DataFrame:
    """Append the remnant (first and last line) of each item with inner lines, if it has at least ``min_words`` words.

    When many sites quote an item within their own text, line deduplication removes its inner lines as boilerplate.
    The first and last lines remain, but would be too small a fraction of the full item to be detected.
    """
    lines = split(item_text, "\n")
    remnants = items.where(size(lines) > 2).withColumn(
        item_text, _first_and_last_lines(lines)
    )
    return items.union(
        remnants.where(regexp_count(item_text, lit(r"\S+")) >= min_words)
    )


def get_protected_lines(
    items: DataFrame, min_words: int = 8, item_text: str = "text"
) -> DataFrame:
    """Return each inner ``line`` of the items whose remnant is too short for :func:`add_item_remnants` to include."""
    lines = split(item_text, "\n")
    short_remnant_items = items.where(
        (size(lines) > 2)
        & (regexp_count(_first_and_last_lines(lines), lit(r"\S+")) < min_words)
    )
    exploded = short_remnant_items.select(
        size(lines).alias("lines"), posexplode(lines).alias("place", "line")
    )
    return exploded.where(col("place").between(1, col("lines") - 2)).select("line")


def _first_and_last_lines(lines: Column) -> Column:
    return concat_ws("\n", get(lines, 0), element_at(lines, -1))


def _key_by_document(rows: DataFrame, id_column: str, text: str) -> DataFrame:
    key = document_key(id_column, text)
    return rows.select(
        key.alias("document"),
        col(id_column).alias("id"),
        utf8_bytes(text).alias("text"),
    )


def _build_sketch_index(
    items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return one row per ``item`` and sketch ``hash``, with the match count a candidate needs (``least_matches``).

    Shingles shared by several items, such as a common instruction, are added to a sketch last. Otherwise every
    document with that phrase would be paired with all of those items.
    """

    def max_missing_shingles(n_shingles: Column) -> Column:
        # The epsilon compensates for floating-point error, e.g. 10 * (1 - 0.8) < 2.
        return floor(n_shingles * (1 - threshold) + 1e-6).cast("int")

    hashes = map_values(
        lambda text: np.unique(_hash_shingles(text, shingle_words)),
        col("item_text"),
        "array<long>",
    )
    hashed = materialize(items.select("item", hashes.alias("hashes")))
    entries = hashed.select("item", explode("hashes").alias("hash"))
    shared_hashes = materialize(entries.groupBy("hash").count().where(col("count") > 1))
    sorted_hashes = sort_array(collect_list(struct("count", "hash")))["hash"]
    hashes_by_item = (
        join_lookup(entries, shared_hashes, ["hash"], "left")
        .groupBy("item")
        .agg(sorted_hashes.alias("hashes"))
    )

    item_size = size("hashes")
    bucket_upper_bound = F.pow(2, ceil(log2(item_size)))
    sketch = F.slice(
        "hashes", 1, max_missing_shingles(bucket_upper_bound) + MIN_GUARANTEED_MATCHES
    )
    min_matches = size(sketch) - max_missing_shingles(item_size)
    return hashes_by_item.select(
        "item", min_matches.alias("least_matches"), explode(sketch).alias("hash")
    )


def _bloom_filter_documents(
    documents: DataFrame, index: DataFrame, shingle_words: int
) -> DataFrame:
    """Keep documents with ``hashes`` that pass a Bloom filter of the index, so only those documents are shuffled."""
    filter_size = min(BLOOM_WORDS_PER_HASH * max(index.count(), 1), MOST_FILTER_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
        for offset in BLOOM_BIT_OFFSETS
    )
    bitmasks = index.groupBy(pmod("hash", lit(filter_size)).alias("word")).agg(
        bit_or(expr(bitmask_sql)).alias("bits")
    )
    bloom_filter = np.zeros(filter_size, np.int64)
    table = bitmasks.toArrow()
    bloom_filter[table["word"].to_numpy()] = table["bits"].to_numpy()

    def probe_filter(text: bytes) -> np.ndarray:
        hashes = _hash_shingles(text, shingle_words)
        for offset in BLOOM_BIT_OFFSETS:
            hashes = hashes[
                bloom_filter[hashes % filter_size] >> (hashes >> offset & 63) & 1 == 1
            ]
        return np.unique(hashes)

    probed = documents.select(
        "document",
        "text",
        map_values(probe_filter, col("text"), "array<long>").alias("hashes"),
    )
    return probed.where(size("hashes") > 0)


def _compute_containment(
    documents: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the exact ``containment`` of each candidate pair, shingling each document only once."""

    def score_items(record: dict) -> list[float]:
        document_shingles = set(shingles(_tokenize(record["text"]), shingle_words))
        item_shingle_sets = (
            set(shingles(_tokenize(text), shingle_words))
            for text in record["item_texts"]
        )
        return [
            len(item_shingles & document_shingles) / len(item_shingles)
            for item_shingles in item_shingle_sets
        ]

    items_by_document = candidates.groupBy("document").agg(
        collect_list(struct("item_id", "item_text")).alias("items")
    )
    udf_input = struct("text", col("items.item_text").alias("item_texts"))
    scored = documents.join(items_by_document, "document").select(
        "document",
        "items.item_id",
        map_values(score_items, udf_input, "array<double>").alias("containment"),
    )
    return scored.select("document", inline(arrays_zip("item_id", "containment")))


def _tokenize(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .casefold()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, shingles(_tokenize(text), shingle_words)),
        np.uint64,
    ).view(np.int64)
