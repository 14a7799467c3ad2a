"""Map-side aggregation of values into lists, with bounded memory.

Beyond a few keys, Spark's built-in list aggregates sort every input row of a task and spill when
the rows don't fit in memory. Pre-aggregating values into lists leaves them far fewer rows to sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTES_HELD = 128 * 2**20

_LISTS_PER_BATCH = 4096


def gather(df: DataFrame, value_col: str, name: str) -> DataFrame:
    """Collect distinct ``value_col`` values into the list ``name``, grouped by all other columns.

    There is no shuffle, and a task flushes its buffer whenever the merged lists fill half of
    ``BYTES_HELD``. A key can therefore have several unordered lists, which the caller must merge.
    """
    keys = [column for column in df.columns if column != value_col]
    max_bytes = BYTES_HELD

    # The helpers are nested so that they are serialized with the task: executors don't need this
    # package installed.
    def make_indices(count: int) -> pa.Array:
        return pa.array(np.arange(count, dtype=np.int32))

    def merge_by_key(tables: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(tables)
        indexed = table.select(keys).append_column(value_col, make_indices(len(table)))
        groups = indexed.group_by(keys, use_threads=False).aggregate(
            [(value_col, "list")]
        )
        row_indices = groups[f"{value_col}_list"].combine_chunks()
        lists = table[name].combine_chunks().take(row_indices.values)
        merged = pa.ListArray.from_arrays(
            lists.offsets.take(row_indices.offsets), lists.values
        )
        return pa.table([*groups.select(keys).columns, merged], [*keys, name])

    def deduplicate_lists(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in table.to_batches(_LISTS_PER_BATCH):
            row_indices = np.repeat(
                np.arange(len(batch)), batch[name].value_lengths().to_numpy()
            )
            entries = pa.table({"row": row_indices, "entry": batch[name].flatten()})
            lists = entries.group_by("row", use_threads=False).aggregate(
                [("entry", "distinct")]
            )
            key_table = pa.table(batch.select(keys)).take(lists["row"])
            yield from key_table.append_column(
                name, lists["entry_distinct"]
            ).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in filter(len, batches):
            singletons = pa.ListArray.from_arrays(
                make_indices(len(batch) + 1), batch[value_col]
            )
            buffer.append(
                pa.table([*batch.select(keys).columns, singletons], [*keys, name])
            )
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes >= max_bytes:
                buffer = [merge_by_key(buffer)]
                buffer_bytes = buffer[0].nbytes
                if 2 * buffer_bytes >= max_bytes:
                    yield from deduplicate_lists(buffer.pop())
                    buffer_bytes = 0
        if buffer:
            yield from deduplicate_lists(merge_by_key(buffer))

    schema = df.select(*keys, F.array(value_col).alias(name)).schema.toNullable()
    return df.mapInArrow(aggregate_partition, schema)
