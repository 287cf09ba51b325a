"""Token-id files: one long array of ids with compact document boundaries.

The file is a Parquet folder of blocks.  A block holds the ids of successive
documents end to end, two bytes each where the vocabulary allows, and the
documents' ends as an Elias-Fano sequence.  Blocks follow each other in
ascending document id, so the folder reads as one concatenated array.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sitepulse.llm.elias_fano import EliasFano
from sitepulse.llm.frames import documents, fields, map_batches, texts_of
from sitepulse.llm.word_ids import tokenizer_file, word_ids
from sitepulse.session import new_run_dir

BLOCK_BYTES = 4 << 20
#: ``part`` and ``block`` order the blocks; ``start`` counts the ids before the block in its part.
BLOCKS = ("part int, block int, start long, n_tokens long, id_bytes int, doc_ids array<long>, "
          "low_bits int, ends_low binary, ends_high binary, ends_samples binary, ids binary")


def write_token_file(df: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text with the tokenizer file ``tokenizer`` and write the ids to ``path``.

    ``end_id`` follows the ids of each document, so a null or empty text has
    one id.  Documents lie in ascending id, null ids first; rows with the same
    id lie side by side.  Other columns are ignored.
    """
    ordered = (df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    out = fields(BLOCKS)
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = word_ids(tokenizer), TaskContext.get().partitionId()
        end, width = np.array([end_id], words.dtype).tobytes(), words.dtype.itemsize
        block, start, size, doc_ids, pieces = 0, 0, 0, [], []

        def closed() -> pa.RecordBatch:
            ends = EliasFano.of(list(accumulate(len(p) // width for p in pieces)), size // width + 1)
            row = (part, block, start, size // width, width, doc_ids, ends.low_bits,
                   ends.low.tobytes(), ends.high.tobytes(), ends.samples.astype("<u4").tobytes(), b"".join(pieces))
            return pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch, "text")):
                ids = words.encode(text) + end
                if pieces and size + len(ids) > BLOCK_BYTES:
                    yield closed()
                    block, start, size, doc_ids, pieces = block + 1, start + size // width, 0, [], []
                doc_ids.append(doc_id)
                pieces.append(ids)
                size += len(ids)
        if pieces:
            yield closed()

    map_batches(ordered, run, out).write.option("compression", "zstd").parquet(path)


def read_token_file(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """The documents of a token file: id, first position, number of ids, checksum and the ids.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian unsigned
    32-bit integers.  ``ids=False`` leaves the ids themselves out.
    """
    blocks = spark.read.schema(fields(BLOCKS)).parquet(path)
    # One row for each writing task, so this stays small.
    totals = sorted((r.part, r.n) for r in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before = dict(zip([part for part, _ in totals], accumulate([n for _, n in totals], initial=0)))
    out = fields("doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids)
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                every = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                n, samples = len(row["doc_ids"]), np.frombuffer(row["ends_samples"], "<u4")
                select = EliasFano(n, row["low_bits"], row["ends_low"], row["ends_high"], samples).select
                ends = np.fromiter(map(select, range(n)), np.int64, n)
                starts = np.concatenate([[0], ends[:-1]])
                spans = list(zip(starts.tolist(), ends.tolist()))
                columns = [row["doc_ids"], starts + before[row["part"]] + row["start"], ends - starts,
                           [zlib.crc32(every[a:b]) for a, b in spans]]
                if ids:
                    columns.append([every[a:b] for a, b in spans])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

    return map_batches(blocks, run, out)


def tokenized_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token file and list where each one lies in it."""
    path = new_run_dir(spark, "token-file")
    write_token_file(documents(spark, base), path, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return read_token_file(spark, path, ids=False)
