"""Packing tokenized documents into as few training sequences of a fixed size as possible.

How many pieces there are of each length is all that the packing itself needs to know. Its plan says
where the k-th piece of each length goes; pieces are numbered where they are written and find their
places there, so no task ever holds all pieces of a length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from strata.llm.length_patterns import pack_lengths
from strata.llm.token_ids import encoder
from strata.llm.tokens import chunks
from strata.session import fresh_dir, ship_package
from strata.tables import load_table

#: Tokens in a sequence, and the id that ends each document.
SEQUENCE, END = 2048, 0
_TEXT_BYTES = 2 << 20


def token_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE, end: int = END) -> DataFrame:
    """Documents as token ids, each ended by `end`, cut only where they are longer than `size`.

    tokenizer: path of a definition that the `tokenizers` library reads, seen by Spark's driver.
    Gives doc_id, piece (from 0), start (the document's ids before it), length, and ids as unsigned
    32-bit numbers, little-endian. A NULL or empty text has the end alone. Repeated rows are all given.
    """
    ship_package(documents.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary
    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for b in chunks(batches, limit=_TEXT_BYTES):
            ids, bounds = encode(b["text"])
            ids = np.insert(ids, bounds[1:], end).astype("<u4")
            bounds = bounds + np.arange(bounds.size)
            n = np.diff(bounds)
            pieces = -(-n // size)
            document = np.repeat(np.arange(n.size), pieces)
            piece = np.arange(document.size) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(n[document] - piece * size, size)
            # Pieces follow each other without gaps, so their ends are also the next ones' starts.
            ends = pa.array(4 * np.insert(np.cumsum(length), 0, 0), pa.int32())
            held = pa.Array.from_buffers(pa.binary(), document.size, [None, ends.buffers()[1], pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([b["doc_id"].take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(piece * size), pa.array(length), held], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Adds sequence_id and offset to rows with a `length` from 1 to `size`.

    In each sequence, rows follow each other from offset 0 without gaps. Other columns are kept as they are.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("length"))
    numbered = StructType([*rows.schema.fields]).add("task", IntegerType()).add("place", LongType())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = Counter(), TaskContext.get().partitionId()
        for b in batches:
            length = b["length"].to_numpy()
            order = np.argsort(length, kind="stable")
            kinds, first, n = np.unique(length[order], return_index=True, return_counts=True)
            place = np.empty(len(b), np.int64)
            place[order] = np.arange(len(b)) + np.repeat([seen[k] for k in kinds.tolist()] - first, n)
            seen.update(dict(zip(kinds.tolist(), n.tolist())))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(np.full(len(b), task), pa.int32()), pa.array(place)], numbered.names)

    # Written once: places hold for the rows of one attempt of a task.
    path = f"{fresh_dir(spark, 'packing')}/pieces"
    rows.mapInArrow(number, numbered).write.parquet(path)
    rows = spark.read.schema(numbered).parquet(path)
    by_task = rows.groupBy("length", "task").count()
    histogram = np.zeros(size + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("count")).collect():
        if length is None or not 0 < length <= size:
            raise ValueError(f"a piece has {length} tokens, not 1 to {size}")
        histogram[length] = n
    # There are no more runs than patterns of three lengths, whatever the number of pieces.
    plan = spark.sparkContext.broadcast(pack_lengths(histogram))
    packed = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = plan.value
        # Length and rank in one number; ranks are below the number of all pieces.
        keys = runs["length"] * (1 << 50) + runs["rank"]
        for b in batches:
            rank = b["place"].to_numpy() + b["before"].to_numpy()
            at = np.searchsorted(keys, b["length"].to_numpy() * (1 << 50) + rank, side="right") - 1
            run = runs[at] if len(b) else runs[:0]
            columns = b["row"].flatten()
            yield pa.RecordBatch.from_arrays([*columns, pa.array(run["sequence"] + rank - run["rank"]), pa.array(np.ascontiguousarray(run["offset"]))], packed.names)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return rows.join(before, ["length", "task"]).select("row", "length", "place", "before").mapInArrow(put, packed)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: sequence_id and ids, from packed pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def run_pack_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids.

    tokenizer: path of the definition; by default word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    pieces = token_pieces(load_table(spark, tables_dir, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack_pieces(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))
