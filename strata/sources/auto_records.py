"""Records of lake files of any kind, each read by the decoder that its extension names.

One pass decodes every file on executors into one schema. A file that its decoder cannot read gives no
records and one mark, from which the list of rejected files is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.coordinates import parse_coordinate
from strata.functions.json_records import match_record, split_array
from strata.schemas import RECORD_FIELDS
from strata.session import ship_package
from strata.sources.listing import CSV_CHUNK, csv_records, extension
from strata.tables import load_table

FORMATS = ("json", "csv", "parquet")
_NUMBERS = ("longitude", "latitude")

#: Text of all fields, and coordinates that a file holds as numbers.
_DECODED = pa.schema(
    [("path", pa.string()), ("format", pa.string()), ("pos", pa.int32())]
    + [(f, pa.string()) for f in RECORD_FIELDS]
    + [(f"{f}_number", pa.float64()) for f in _NUMBERS]
)


class UnreadableFile(ValueError):
    """A file that isn't of the format that it is read as."""


def _table(records: list[tuple[int, dict]]) -> pa.Table:
    columns = {"pos": pa.array([n for n, _ in records], pa.int32())}
    return pa.table(columns | {f: pa.array([r[f] for _, r in records], pa.string()) for f in RECORD_FIELDS})


def _json_records(content: bytes) -> Iterator[pa.Table]:
    elements = split_array(content)
    if elements is None:
        raise UnreadableFile("not a JSON array")
    matched = ((n, match_record(e)) for n, e in enumerate(elements) if e.startswith("{"))
    while chunk := list(islice(matched, CSV_CHUNK)):
        yield _table(chunk)


def _csv_records(content: bytes) -> Iterator[pa.Table]:
    rows = csv_records(content)
    if rows is None:
        raise UnreadableFile("no header line")
    numbered = ((n, dict(zip(RECORD_FIELDS, row))) for n, row in enumerate(rows))
    while chunk := list(islice(numbered, CSV_CHUNK)):
        yield _table(chunk)


def _parquet_records(content: bytes) -> Iterator[pa.Table]:
    """Row groups of a file, one at a time; fields that it doesn't store are NULL."""
    try:
        file = pq.ParquetFile(pa.BufferReader(content))
        stored = [f for f in RECORD_FIELDS if f in file.schema_arrow.names]
        at = 0
        for group in range(file.num_row_groups):
            table = file.read_row_group(group, columns=stored)
            columns = {"pos": pa.array(range(at, at + file.metadata.row_group(group).num_rows), pa.int32())}
            for f in stored:
                number = f in _NUMBERS and not pa.types.is_string(table[f].type)
                columns[f"{f}_number" if number else f] = pc.cast(table[f], pa.float64() if number else pa.string())
            at += len(columns["pos"])
            yield pa.table(columns)
    except (pa.ArrowException, OSError) as error:
        raise UnreadableFile(str(error)) from error


_READERS = {"json": _json_records, "csv": _csv_records, "parquet": _parquet_records}


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, fmt, content in zip(*(batch[c] for c in ("path", "format", "content"))):
            try:
                # A file is read to its end before any of it is passed on, since a fault may come late.
                tables = list(_READERS[fmt.as_py()](content.as_py() or b""))
            except UnreadableFile:
                tables = [pa.table({"pos": pa.nulls(1, pa.int32())})]
            for t in tables:
                fixed = {"path": path, "format": fmt}
                columns = [pa.repeat(fixed[f.name], len(t)) if f.name in fixed else t[f.name] if f.name in t.column_names else pa.nulls(len(t), f.type) for f in _DECODED]
                yield from pa.Table.from_arrays(columns, schema=_DECODED).to_batches()


def auto_format_records(listing: DataFrame, fmt: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(records, rejected files) of every file in a listing.

    'json' files hold an array of objects, 'csv' files a header and records, 'parquet' files the record
    fields; files with another extension hold no records. With `fmt` all files are read as that format,
    whatever they are called. Records have path, format, pos (place in the file, from 0) and the 16
    fields, text as it stands and coordinates as numbers (NULL where the text isn't one).
    """
    if fmt is not None and fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {', '.join(FORMATS)}")
    ship_package(listing.sparkSession)
    files = listing.select("path", (extension() if fmt is None else F.lit(fmt)).alias("format"), "content")
    schema = ", ".join(["path string, format string, pos int", *[f"{f} string" for f in RECORD_FIELDS], *[f"{f}_number double" for f in _NUMBERS]])
    decoded = files.where(F.col("format").isin(*FORMATS)).mapInArrow(_decode, schema)
    number = lambda f: F.coalesce(f"{f}_number", parse_coordinate(f)).alias(f)
    records = decoded.where("pos is not null").select("path", "format", "pos", *[number(f) if f in _NUMBERS else f for f in RECORD_FIELDS])
    return records, decoded.where("pos is null").select("path", "format")


def run_auto_format_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all lake files, each read as its extension says."""
    return auto_format_records(load_table(spark, tables_dir, "layer_files"))[0]
