"""Balanced range partitioning with fixed boundaries that stay consistent across multiple passes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class Ranges:
    """Ranges indexed 0 to ``count - 1``. Each of the sorted ``edges`` is the next range's inclusive lower bound."""

    edges: Column
    count: int

    @classmethod
    def of(cls, df: DataFrame, value: Column, max_ranges: int) -> "Ranges":
        """Build up to ``max_ranges`` ranges with similar row counts, for a ``value`` of any sortable type.

        Like Spark's range partitioner, this sorts a fixed number of samples per range. The samples stay in the
        JVM, and the boundaries are embedded in later plans as a single literal. Boundaries only affect partitioning.
        """
        values = df.select(value.alias("value"))
        fraction = min(1.0, SAMPLES_PER_RANGE * max_ranges / max(values.count(), 1))
        samples = values.sample(fraction, seed=0).agg(
            sort_array(collect_list("value")).alias("probes")
        )
        step = ceil(size("probes") / max_ranges)
        edges = array_distinct(
            F.filter("probes", lambda _, index: (index > 0) & (index % step == 0))
        )
        edges_json, num_edges = samples.select(to_json(edges), size(edges)).first()
        return cls(
            sort_array(
                from_json(lit(edges_json), ArrayType(values.schema["value"].dataType))
            ),
            num_edges + 1,
        )

    def number(self, value: Column) -> Column:
        """Find the index of the range containing ``value`` by binary search. Nulls map to range 0."""
        strides = [1 << power for power in reversed(range(self.count.bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(self.edges, index + stride - 1) <= value, index + stride
            ).otherwise(index)

        return aggregate(lit(strides), lit(0), advance)
