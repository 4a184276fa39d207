"""Writing the corpus as one long run of token ids, in ascending document order.

Documents are dealt to tasks by ranges of their id, encoded there, and packed
into segments of :mod:`.integer_blocks`.  Each segment is one row of a Parquet
table, so that Spark's writer commits whole files, on any shared store, and a
lost executor leaves no half-written output.  ``file`` and ``segment`` give the
order; ``doc_ids`` and ``lengths`` index the documents within a segment.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.llm.chunks import ChunkTable, runs
from payrecon.llm.integer_blocks import PARTS, pack, unpack
from payrecon.llm.tables import read_table
from payrecon.llm.words import text_runs
from payrecon.sources.sinks import fresh_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
#: The id that ends every document.
END_ID = 0

SCHEMA = ("file int, segment int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
          + ", ".join(f"{part} binary" for part in PARTS))


#: Bytes of text in one segment, more only where a single text is longer.
SEGMENT_BYTES = 2 << 20


@cache
def _encoder(path: str) -> ChunkTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return ChunkTable(lambda chunks: [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)], split_stops=True)


def write_token_files(docs: DataFrame, folder: str, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode ``docs`` and write the segments to a new ``folder``.

    A null text counts as empty and holds the end id alone.  Documents of equal
    id follow one another, ordered by a digest of their text; null ids come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in text_runs(batch.column(1), SEGMENT_BYTES):
                values, start, length, owner = _encoder(path)(texts)
                lengths = np.bincount(owner, length, len(texts)).astype(np.int64)
                parts = pack(np.insert(runs(values, start, length), np.cumsum(lengths), END_ID))
                lengths += 1
                row = [file, segment, int(lengths.sum()), batch.column(0).slice(texts.first, len(texts)).to_pylist(), lengths.tolist(),
                       *(part.tobytes() for part in parts.values())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)], names)
                segment += 1

    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * len(PARTS)]
    names = ["file", "segment", "n_ids", "doc_ids", "lengths", *PARTS]
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, SCHEMA).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of written token files, read back from their blocks.

    Returns ``doc_id``, ``start`` (ids before the document), ``n_tokens`` with
    the end id, and ``ids_crc32`` of the ids as little-endian 32-bit integers.
    """
    segments = spark.read.schema(SCHEMA).parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                parts = {name: np.frombuffer(value[name], kind) for name, kind in PARTS.items()}
                ids = unpack(parts, value["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(value["lengths"])
                starts = ends - value["lengths"]
                digests = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value["file"]] * n, pa.int32()), pa.array([value["segment"]] * n, pa.int32()),
                     pa.array(value["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(value["lengths"], pa.int64()), pa.array(digests, pa.int64())],
                    ["file", "segment", "doc_id", "within", "n_tokens", "ids_crc32"])

    documents = segments.mapInArrow(
        run, "file int, segment int, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint")
    # One number per file gives where each file starts, then one per segment within its file.
    files = segments.groupBy("file").agg(F.sum("n_ids").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum("n_ids").over(
        Window.partitionBy("file").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (segments.select("file", "segment", within.alias("ahead"))
              .join(files.select("file", before.alias("before")), "file")
              .select("file", "segment", (F.col("before") + F.col("ahead")).alias("first")))
    return documents.join(starts, ["file", "segment"]).select(
        "doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def packed_documents(spark: SparkSession, folder: str, path: str | None = None, out: str | None = None) -> DataFrame:
    """Write all documents as token files, then list them as read back."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    out = out or fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), out, path)
    return read_token_files(spark, out)
