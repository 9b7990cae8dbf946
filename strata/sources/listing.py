"""Files of the lake, read from a binary file listing.

A listing has one row per file: path, modification_time, length and content (the shape of
Spark's `binaryFile` source, see `list_files`). Scans pick files by name and decode their
bytes on executors, one file per row, so the work spreads with the number of files:

* JSON arrays are split by a strict parser that keeps each value's text;
* CSV text and Parquet bytes are decoded in `mapInPandas` with the Python csv module and
  pyarrow, since a CSV record may span lines and Parquet bytes are not a Spark column type.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.json_records import is_json_object, json_array_elements, parse_json, record_fields
from strata.lake import check_layer
from strata.schemas import PARTITION_KEY, RECORD_FIELDS
from strata.session import ship_package

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

FILE_FIELDS = tuple(f for f in RECORD_FIELDS if f != PARTITION_KEY)
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under `root` as a listing (recursive; Spark reads the bytes on executors)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def trimmed_path() -> F.Column:
    """The path without trailing '/'."""
    return F.regexp_replace(F.col("path"), "/+$", "")


def file_name() -> F.Column:
    return F.regexp_extract(trimmed_path(), r"([^/]*)$", 1)


def extension() -> F.Column:
    """Lower-cased text after the last '.' of the path (trailing '/' removed); NULL if none."""
    p = trimmed_path()
    return F.when(p.contains("."), F.lower(F.regexp_extract(p, r"\.([^.]*)$", 1)))


# ---- raw bytes ----------------------------------------------------------------------------


def binary_scan(listing: DataFrame) -> DataFrame:
    """Path, time, size in bytes and MD5 of every file."""
    return listing.select(
        "path",
        "modification_time",
        F.octet_length("content").cast("bigint").alias("length"),
        F.md5("content").alias("content_md5"),
    )


def file_inventory(listing: DataFrame, root: str = "lake") -> DataFrame:
    """Per layer and kind of file: files, bytes, zero-byte files and the latest change."""
    name = file_name()
    ext = F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
    kind = (
        F.when(name.startswith("_"), "marker")
        .when(name.endswith(".crc"), "checksum")
        .when(name.contains(".") & ext.isin("parquet", "json", "csv"), ext)
        .otherwise("other")
    )
    layer = F.regexp_extract(F.col("path"), f"^{root}/([^/]*)", 1)
    return listing.groupBy(layer.alias("layer"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("length") == 0, 1)).alias("zero_byte"),
        F.max("modification_time").alias("latest"),
    )


# ---- JSON ---------------------------------------------------------------------------------


def json_files(listing: DataFrame) -> DataFrame:
    return listing.where(F.lower(trimmed_path()).endswith(".json"))


def _parsed_json(files: DataFrame) -> DataFrame:
    return files.select("path", json_array_elements(F.col("content")).alias("elements"))


def json_array_records(files: DataFrame) -> DataFrame:
    """One row per object element of each file's JSON array, matched to the 16 fields as text."""
    el = _parsed_json(files).select("path", F.posexplode("elements").alias("pos", "e"))
    objs = el.where(is_json_object(F.col("e")))
    return objs.select(
        "path", F.col("pos").cast("int").alias("pos"), record_fields(F.col("e")).alias("r")
    ).select("path", "pos", *[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS])


def rejected_json_files(files: DataFrame) -> DataFrame:
    """Files that are empty, not valid JSON or not an array."""
    return _parsed_json(files).where(F.col("elements").isNull()).select("path")


def json_array_scan(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected files) of every '.json' file (any letter case) in the listing."""
    files = json_files(listing)
    return json_array_records(files), rejected_json_files(files)


def layer_json_scan(listing: DataFrame, layer: str, root: str = "lake") -> tuple[DataFrame, DataFrame]:
    """(records, rejected files) of one layer's JSON files; markers and hidden files skipped.

    The layer name is checked before anything is read.
    """
    files = layer_files(listing, layer, "json", root)
    return json_array_records(files), rejected_json_files(files)


def layer_files(listing: DataFrame, layer: str, fmt: str, root: str = "lake") -> DataFrame:
    """Files of one layer whose name (trailing '/' removed) ends in the format's extension in
    any letter case; names starting with '_' or '.' (markers, checksums) are skipped. The
    layer name is checked first."""
    check_layer(layer)
    name = file_name()
    return listing.where(
        F.col("path").startswith(f"{root}/{layer}/")
        & F.lower(name).endswith(f".{fmt}")
        & ~name.startswith("_")
        & ~name.startswith(".")
    )


def layer_scan(listing: DataFrame, layer: str, fmt: str = "parquet", root: str = "lake") -> DataFrame:
    """A whole layer read in one format: 'json' (records of each file's array), 'csv' (header
    matched to the record fields, all text), 'parquet' (each file's stored columns) or
    'binary' (path, time, size, digest)."""
    if fmt == "binary":
        check_layer(layer)
        return binary_scan(listing.where(F.col("path").startswith(f"{root}/{layer}/")))
    files = layer_files(listing, layer, fmt, root)
    if fmt == "json":
        return json_array_records(files)
    if fmt == "csv":
        return csv_scan(files)
    if fmt == "parquet":
        return parquet_file_scan(files)
    raise ValueError(f"unsupported format {fmt!r}; expected json, csv, parquet or binary")


# ---- CSV ----------------------------------------------------------------------------------

#: Records that the CSV reader hands on at a time.
CSV_CHUNK = 20_000

CSV_OUTPUT = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]
)


def _csv_rows(text: str):
    """Records of CSV text: header names, then one list per record. An unquoted empty field
    is None, a quoted one the empty string. Blank lines are no records; fields have any length."""
    csv.field_size_limit(2**31 - 1)
    return filter(None, csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL, strict=False))


def csv_records(content: bytes) -> Iterator[tuple[str | None, ...]] | None:
    """The 16 fields of each record of a CSV file, by its header's names; None without a header."""
    reader = _csv_rows(content.decode("utf-8", errors="replace"))
    header = next(reader, None)
    if header is None:
        return None
    index = {name: i for i, name in enumerate(header) if name is not None}
    places = [index.get(f) for f in RECORD_FIELDS]
    return (tuple(rec[i] if i is not None and i < len(rec) else None for i in places) for rec in reader)


def _decode_csv(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = CSV_OUTPUT.fieldNames()
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            records = enumerate(csv_records(bytes(content or b"")) or (), start=1)
            while chunk := list(islice(records, CSV_CHUNK)):
                yield pd.DataFrame([(path, line, *rec) for line, rec in chunk], columns=names)


def csv_scan(listing: DataFrame) -> DataFrame:
    """Records of every '.csv' file (any letter case; header matched to the 16 fields by
    name, every value as text, no type inference)."""
    ship_package(listing.sparkSession)
    files = listing.where(F.lower(trimmed_path()).endswith(".csv")).select("path", "content")
    return files.mapInPandas(_decode_csv, CSV_OUTPUT)


# ---- Parquet ------------------------------------------------------------------------------

PARQUET_OUTPUT = T.StructType(
    [T.StructField("path", T.StringType())]
    + [
        T.StructField(f, T.DoubleType() if f in ("longitude", "latitude") else T.StringType())
        for f in FILE_FIELDS
    ]
)


def _decode_parquet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of each Parquet file in the batch; extra input columns (other than content) are
    carried onto every row of their file."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    for pdf in batches:
        carried = [c for c in pdf.columns if c != "content"]
        for _, row in pdf.iterrows():
            table = pq.read_table(pa.BufferReader(bytes(row["content"])))
            cols = {}
            for f in FILE_FIELDS:
                want = pa.float64() if f in ("longitude", "latitude") else pa.string()
                if f in table.column_names:
                    cols[f] = pc.cast(table.column(f), want)
                else:
                    cols[f] = pa.nulls(table.num_rows, want)
            out = pa.table(cols).to_pandas()
            for c in carried:
                out[c] = row[c]
            yield out


def parquet_file_scan(listing: DataFrame) -> DataFrame:
    """Rows of every '.parquet' file (any letter case), each file read alone with its own
    columns: the 15 stored record fields, coordinates as DOUBLE."""
    ship_package(listing.sparkSession)
    files = listing.where(F.lower(F.col("path")).endswith(".parquet")).select("path", "content")
    return files.mapInPandas(_decode_parquet, PARQUET_OUTPUT).select(*PARQUET_OUTPUT.fieldNames())


def partition_value(key: str = PARTITION_KEY) -> F.Column:
    """The value of `key=...` in the path's directories, %XX escapes decoded, no type
    inference; the default-partition marker gives NULL."""
    raw = F.regexp_extract(F.col("path"), f"(?:^|/){key}=([^/]*)/", 1)
    decoded = F.expr(f"try_url_decode(replace(regexp_extract(path, '(?:^|/){key}=([^/]*)/', 1), '+', '%2B'))")
    return F.when((raw == "") | (raw == DEFAULT_PARTITION), F.lit(None)).otherwise(decoded)


def partitioned_parquet_scan(listing: DataFrame, root: str = "lake", layer: str = "silver") -> DataFrame:
    """The clean layer read in place: its '.parquet' files (exact case) under the layer,
    state_province recovered from the directory names; other files ignored."""
    files = listing.where(
        F.col("path").startswith(f"{root}/{layer}/") & F.col("path").endswith(".parquet")
    )
    ship_package(listing.sparkSession)
    keyed = files.select("path", partition_value().alias(PARTITION_KEY), "content")
    schema = T.StructType(list(PARQUET_OUTPUT.fields) + [T.StructField(PARTITION_KEY, T.StringType())])
    # The partition value rides along with each file's rows: no join back by path.
    return keyed.mapInPandas(_decode_parquet, schema).select(*RECORD_FIELDS)


# ---- format by extension ------------------------------------------------------------------

AUTO_OUTPUT = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _probe_file(fmt: str, content: bytes) -> tuple[bool, int | None]:
    if fmt == "json":
        try:
            value = parse_json(content.decode())
        except ValueError:
            return False, None
        return True, len(value) if isinstance(value, list) else 1
    if fmt == "parquet":
        import pyarrow as pa
        import pyarrow.parquet as pq

        try:
            return True, pq.ParquetFile(pa.BufferReader(content)).metadata.num_rows
        except Exception:
            return False, None
    if fmt == "csv":
        try:
            reader = _csv_rows(content.decode("utf-8"))
            if next(reader, None) is None:
                return False, None
            return True, sum(1 for _ in reader)
        except (csv.Error, UnicodeDecodeError):
            return False, None
    return True, None


def _probe_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        valid, rows = [], []
        for fmt, content in zip(pdf["format"], pdf["content"]):
            v, n = _probe_file(fmt, bytes(content) if content is not None else b"")
            valid.append(v)
            rows.append(n)
        yield pd.DataFrame(
            {
                "path": pdf["path"],
                "format": pdf["format"],
                "valid": valid,
                "rows": pd.array(rows, dtype="Int64"),
            }
        )


def auto_format_scan(listing: DataFrame) -> DataFrame:
    """Per file: the reader its extension selects (json, parquet, csv, else binary), whether
    the file reads, and how many records it yields."""
    ship_package(listing.sparkSession)
    ext = extension()
    fmt = F.when(ext.isin("json", "parquet", "csv"), ext).otherwise(F.lit("binary"))
    # Bytes of files read as binary are not needed to describe them, so they stay in the JVM.
    content = F.when(fmt != "binary", F.col("content"))
    return listing.select("path", fmt.alias("format"), content.alias("content")).mapInPandas(
        _probe_batches, AUTO_OUTPUT
    )


# ---- entry points over the input tables ---------------------------------------------------


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.tables import load_table

    return load_table(spark, tables_dir, "layer_files")


def run_binary_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lake file's path, time, size and MD5."""
    return binary_scan(_listing(spark, tables_dir))


def run_layer_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes, empty files and latest change per layer and kind of file."""
    return file_inventory(_listing(spark, tables_dir))


def run_json_array_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every JSON file in the lake."""
    return json_array_scan(_listing(spark, tables_dir))[0]


def run_layer_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the raw layer's JSON files."""
    return layer_json_scan(_listing(spark, tables_dir), "bronze")[0]


def run_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every CSV export in the lake."""
    return csv_scan(_listing(spark, tables_dir))


def run_parquet_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every Parquet file, each read alone."""
    return parquet_file_scan(_listing(spark, tables_dir))


def run_partitioned_parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean layer's Parquet files with state_province from their directories."""
    return partitioned_parquet_scan(_listing(spark, tables_dir))


def run_auto_format_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each lake file yields under the reader its extension selects."""
    return auto_format_scan(_listing(spark, tables_dir))


# ---- DuckDB SQL stating the same results over the input tables, for tests----------------------------

BINARY_SCAN_SQL = """
SELECT path, modification_time, octet_length(content) AS length, md5(content) AS content_md5
FROM layer_files
"""

LAYER_FILE_INVENTORY_SQL = r"""
WITH f AS (
  SELECT *, regexp_extract(regexp_replace(path, '/+$', ''), '([^/]*)$', 1) AS name,
         regexp_extract(path, '^lake/([^/]*)', 1) AS layer FROM layer_files),
k AS (
  SELECT *, CASE WHEN starts_with(name, '_') THEN 'marker'
                 WHEN ends_with(name, '.crc') THEN 'checksum'
                 WHEN contains(name, '.') AND lower(regexp_extract(name, '\.([^.]*)$', 1)) IN ('parquet', 'json', 'csv')
                   THEN lower(regexp_extract(name, '\.([^.]*)$', 1))
                 ELSE 'other' END AS kind FROM f)
SELECT layer, kind, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes,
       count(CASE WHEN length = 0 THEN 1 END) AS zero_byte, max(modification_time) AS latest
FROM k GROUP BY 1, 2
"""
