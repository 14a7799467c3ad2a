"""Text file output with custom file names, which Spark's writers do not support."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slottrace.sources import filesystem
from slottrace.workspace import materialize

DRAFT_PREFIX = ".draft-"


def write_text_files(fragments: DataFrame, folder: str) -> DataFrame:
    """Write each ``file_path`` under ``folder`` by concatenating its ``text`` in ``position`` order.

    Executors stream the fragments to a hidden draft file and then rename it, so each write is atomic
    and task retries are idempotent. Returns each ``file_path`` with its size in ``bytes``.
    """
    uri = filesystem.to_arrow_uri(fragments.sparkSession, folder)

    # Both helpers are nested so that they are serialized by value: executors do not need this
    # package installed.
    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer, bool]]:
        for batch in batches:
            paths = pc.run_end_encode(batch["file_path"])
            end_offsets = paths.run_ends.to_pylist()
            texts = pa.ListArray.from_arrays([0, *end_offsets], batch["text"])
            joined = pc.binary_join(texts, pa.scalar("", batch["text"].type))
            for path, text, end in zip(paths.values.to_pylist(), joined, end_offsets):
                yield path, text.as_buffer(), batch["is_last"][end - 1].as_py()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for path, chunks in groupby(iter_chunks(batches), key=itemgetter(0)):
            if ".." in path.split("/"):
                raise ValueError(f"{path!r} leads out of the output folder")
            parent, name = f"{root}/{path}".rsplit("/", 1)
            draft_path = f"{parent}/{DRAFT_PREFIX}{uuid4().hex}"
            bytes_written = 0
            is_complete = False
            fs.create_dir(parent)
            with fs.open_output_stream(draft_path, compression=None) as stream:
                for _, text, is_complete in chunks:
                    bytes_written += stream.write(text)
            # On a failing executor, the input can be truncated without raising an error.
            if not is_complete:
                raise EOFError(f"the pieces of {path!r} broke off")
            fs.move(draft_path, f"{parent}/{name}")
            yield pa.RecordBatch.from_pydict(
                {"file_path": [path], "bytes": [bytes_written]}
            )

    next_path = F.lead("file_path").over(
        Window.partitionBy("file_path").orderBy("position")
    )
    return materialize(
        fragments.withColumn("is_last", next_path.isNull())
        .sortWithinPartitions("file_path", "position", "is_last")
        .select("file_path", "text", "is_last")
        .mapInArrow(write_partition, "file_path string, bytes bigint")
    )
