"""Distributed rankings, exact medians and histograms that never load a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slottrace.functions.columns import array_literal
from slottrace.workspace import materialize


def create_values_df(spark: SparkSession, col_name: str, values: list) -> DataFrame:
    """Create a single-column DataFrame of ``values``, used to include empty groups in reports."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(values)).alias(col_name)
    )


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number ordered by ``order_cols``, which must have no ties.

    Rows are range-partitioned and numbered within each partition. Only one summary row per
    partition is collected to the driver, to compute the partition offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    next_row = 1
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row - min_id
        next_row += row_count
    offset = array_literal(offsets, "bigint")[F.col("_range")]
    return sorted_df.withColumn(output_col, F.col(output_col) + offset).drop("_range")


def with_rank(df: DataFrame, value_col: str, id_col: str, output_col: str) -> DataFrame:
    """Add a global SQL-style ``RANK`` by ascending ``value_col``. ``id_col`` must be unique."""
    numbered_df = with_global_row_number(df, [value_col, id_col], output_col)
    ranks_df = numbered_df.groupBy(value_col).agg(F.min(output_col).alias(output_col))
    return (
        numbered_df.drop(output_col)
        .join(ranks_df, value_col)
        .select(*df.columns, output_col)
    )


def compute_summary_stats(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Compute ``rows``, non-null ``values``, ``mean``, ``median`` and ``max`` for each group.

    The median is exact. It is derived from cumulative counts of the distinct values, so memory use
    per group scales with cardinality rather than row count.
    """
    counts_df = df.groupBy(*group_cols, value.alias("value")).agg(
        F.count("*").alias("rows"), F.count(value).alias("values")
    )
    window = Window.partitionBy(*group_cols)
    excess = 2 * F.sum("values").over(window.orderBy("value")) - F.sum("values").over(
        window
    )
    lower_median = F.min(F.when(F.col("excess") >= 0, F.col("value")))
    upper_median = F.min(F.when(F.col("excess") > 0, F.col("value")))
    return (
        counts_df.withColumn("excess", excess)
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("values").alias("values"),
            F.try_divide(
                F.sum(F.col("value") * F.col("values")), F.sum("values")
            ).alias("mean"),
            ((lower_median + upper_median) / 2).alias("median"),
            F.max("value").alias("max"),
        )
    )


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins from ``low`` to ``high``. Only the last is right-inclusive."""

    low: float
    high: float
    count: int

    def number(self, value: Column) -> Column:
        """Return the 1-based bin number of ``value``, or null if it is out of range."""
        bin_index = F.floor((value - self.low) * self.count / (self.high - self.low))
        bin_number = F.least(bin_index + 1, F.lit(self.count)).cast("int")
        return F.when(value.between(self.low, self.high), bin_number)

    def edge(self, edge_index: Column) -> Column:
        """Return the bin edge at ``edge_index``, where index 0 is ``low``."""
        return edge_index * float(self.high - self.low) / self.count + self.low


def compute_histograms(
    df: DataFrame, bin_specs: Mapping[str, Bins], count_col: str
) -> DataFrame:
    """Count (``histogram``, ``value``) rows per histogram and bin, including empty bins."""

    def per_histogram(build_expr: Callable[[Bins], Column | int]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("histogram") == name, build_expr(b))
                for name, b in bin_specs.items()
            )
        )

    bin_number = per_histogram(lambda bins: bins.number(F.col("value")))
    counts_df = df.groupBy("histogram", bin_number.alias("bin")).agg(
        F.count("*").alias(count_col)
    )
    all_bins_df = (
        create_values_df(df.sparkSession, "histogram", list(bin_specs))
        .withColumn(
            "bin",
            F.explode(F.sequence(F.lit(1), per_histogram(lambda bins: bins.count))),
        )
        .withColumn(
            "lower_edge", per_histogram(lambda bins: bins.edge(F.col("bin") - 1))
        )
        .withColumn("upper_edge", per_histogram(lambda bins: bins.edge(F.col("bin"))))
    )
    return all_bins_df.join(counts_df, ["histogram", "bin"], "left").fillna(
        0, [count_col]
    )
