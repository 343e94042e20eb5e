"""URL allowlist and blocklist filtering using a sort-merge range join against a rules table.

Reversing the labels of ``blog.example.org`` gives the key ``org.example.blog.``, so a host and its subdomains map
to the interval of keys sharing that prefix. These intervals are either nested or disjoint. URLs and rules are
sorted together, and a single sweep maintains a stack of the rules with open intervals. Neither side is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    substring,
    translate,
    xxhash64,
)

from metropanel.operators.ranges import Ranges
from metropanel.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Captures the host and path of a URL: everything after the first "://", up to any query or fragment.
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Longer than any real host name. Truncating range boundaries to this length caps their size without affecting results.
MAX_BOUNDARY_CHARS = 300
RESULT_COLUMNS = ["id", "host", "path", "rule", "verdict"]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its path is
    a prefix of the URL's path. Precedence goes to the longest rule, then the longest host, then ``block``. If no
    rule matches, the rule is null and the verdict is ``default``. Only A-Z in hosts are lowercased.

    A URL that is null or has no ``://`` gets an empty host and path. Duplicate pages are preserved, and only their id
    and URL columns are read. Rules without a host or verdict are ignored; rules without a path match every path.
    """
    page_id = col(id_column)
    host, path = (
        coalesce(regexp_extract(url_column, HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(
        page_id.alias("id"), _lower_ascii(host).alias("host"), path.alias("path")
    )
    # The hash suffix salts a hot host across many ranges while keeping each URL inside its host's interval.
    keyed_urls = parsed.withColumn(
        "key", concat(_host_key(col("host")), F.hex(xxhash64("id", "path")))
    )
    ranges = Ranges.of(
        keyed_urls,
        substring("key", 1, MAX_BOUNDARY_CHARS),
        get_shuffle_partitions(pages.sparkSession),
    )

    url_events = keyed_urls.withColumn("range", ranges.number(col("key")))
    events = url_events.unionByName(
        _assign_rules_to_ranges(rules, ranges), allowMissingColumns=True
    )
    sorted_events = events.repartitionById(ranges.count, "range").sortWithinPartitions(
        "key"
    )
    classified = sorted_events.mapInArrow(
        _sweep_url_events, events.select(*RESULT_COLUMNS).schema
    )
    return classified.fillna({"verdict": default}).withColumnRenamed("id", id_column)


def _lower_ascii(text: Column) -> Column:
    return translate(text, UPPER_CASE, UPPER_CASE.lower())


def _host_key(host: Column, suffix: str = ".") -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(suffix))


def _assign_rules_to_ranges(rules: DataFrame, ranges: Ranges) -> DataFrame:
    """Replicate each rule to every range that its interval overlaps."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    # "/" follows "." in ASCII, so it gives the interval's exclusive upper bound.
    start_key = _host_key(host)
    end_key = _host_key(host, "/")
    return rules.where((host != "") & col("verdict").isNotNull()).select(
        start_key.alias("key"),
        path.alias("path"),
        concat(host, path).alias("rule"),
        "verdict",
        explode(sequence(ranges.number(start_key), ranges.number(end_key))).alias(
            "range"
        ),
    )


@dataclass
class _HostRules:
    """The rules for one host, indexed by path."""

    key: str
    rules: dict[str, tuple[str, str]] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, rule: str, verdict: str) -> None:
        if verdict == BLOCK or path not in self.rules:
            self.rules[path] = (rule, verdict)
            self.path_lengths.add(len(path))

    def fitting(self, path: str) -> list[tuple[str, str]]:
        return [
            self.rules[path[:length]]
            for length in self.path_lengths
            if path[:length] in self.rules
        ]


def _sweep_url_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in sorted events, keeping rules for only one chain of nested hosts in memory."""
    stack: list[_HostRules] = []
    for batch in batches:
        decisions = []
        for key, path, rule, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "path", "rule", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule is None:
                matches = [
                    match
                    for host_rules in reversed(stack)
                    for match in host_rules.fitting(path)
                ]
                decisions.append(
                    max(matches, key=lambda match: len(match[0]), default=(None, None))
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key))
            stack[-1].add(path, rule, verdict)
        urls = batch.filter(batch["rule"].is_null())
        decision_arrays = [
            pa.array([decision[i] for decision in decisions], batch["rule"].type)
            for i in (0, 1)
        ]
        yield pa.record_batch(
            [urls["id"], urls["host"], urls["path"], *decision_arrays], RESULT_COLUMNS
        )
