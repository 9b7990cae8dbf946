"""Reading and replacing the layers of a lake: bronze (raw), silver (clean), gold (summary).

A layer lives at `<root>/<layer>/` and holds two slots, `slot-a` and `slot-b`. A write goes to
the slot that is not current, through Spark's own overwrite (which clears whatever that slot
held: the version before last, or the partial output of a stopped attempt). Only when Spark has
committed the job is a zero-byte marker `_COMMITTED-<sequence>` created in the slot; the slot
with the highest committed sequence is the layer's current content.

So readers always see the previous complete version or the new complete version, never a mix;
a failed or killed write leaves the current version untouched; and rerunning a write replaces
the layer whole. Creating a file is atomic on HDFS, local and object-store file systems, so the
commit needs no rename. Only Hadoop file-system metadata calls run on the driver; every byte is
written by executors.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import LAYERS

SLOTS = ("slot-a", "slot-b")
_MARKER = re.compile(r"^_COMMITTED-(\d+)$")


class UnknownLayerError(ValueError):
    """A layer name outside bronze, silver and gold."""


class EmptyPayloadError(ValueError):
    """A write of no rows where the caller does not allow one."""


def check_layer(layer: str) -> str:
    if layer not in LAYERS:
        raise UnknownLayerError(f"unknown layer {layer!r}; expected one of {', '.join(LAYERS)}")
    return layer


def hadoop_path(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) for `path`, for metadata calls made on Spark's driver."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def _slot_sequence(spark: SparkSession, slot_path: str) -> int | None:
    fs, p = hadoop_path(spark, slot_path)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        m = _MARKER.match(status.getPath().getName())
        if m:
            seq = int(m.group(1))
            best = seq if best is None else max(best, seq)
    return best


def _layer_dir(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{check_layer(layer)}"


def current_version(spark: SparkSession, base: str) -> tuple[str | None, int]:
    """(path of the committed slot under `base` or None, its commit sequence or 0)."""
    base = base.rstrip("/")
    found = []
    for s in SLOTS:
        seq = _slot_sequence(spark, f"{base}/{s}")
        if seq is not None:
            found.append((seq, f"{base}/{s}"))
    if not found:
        return None, 0
    seq, path = max(found)
    return path, seq


def current_slot(spark: SparkSession, root: str, layer: str) -> tuple[str | None, int]:
    """(path of the layer's current slot or None, its commit sequence or 0)."""
    return current_version(spark, _layer_dir(root, layer))


def write_dataset(
    df: DataFrame,
    base: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    options: dict | None = None,
) -> tuple[str, int]:
    """Replaces the dataset kept under `base` (two slots, commit marker); returns the committed
    slot and the rows written, counted on the write itself."""
    spark = df.sparkSession
    base = base.rstrip("/")
    current, seq = current_version(spark, base)
    target = f"{base}/{SLOTS[1]}" if current == f"{base}/{SLOTS[0]}" else f"{base}/{SLOTS[0]}"
    obs = Observation(f"rows-{uuid.uuid4().hex[:12]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").format(fmt).option(
        "partitionOverwriteMode", "static"
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    rows = obs.get.get("rows", 0)
    fs, p = hadoop_path(spark, f"{target}/_COMMITTED-{seq + 1:012d}")
    fs.create(p, False).close()
    return target, int(rows)


def read_dataset(
    spark: SparkSession,
    base: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    options: dict | None = None,
) -> DataFrame:
    """The committed version of a dataset; with a schema, a never-written one reads as empty."""
    path = current_version(spark, base)[0]
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"{base!r} has no committed version")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def write_layer(
    df: DataFrame,
    root: str,
    layer: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    allow_empty: bool = True,
    options: dict | None = None,
) -> tuple[str, int]:
    """Replaces a layer with the rows of `df` and returns (committed path, rows written).

    The row count is observed on the write itself, so the data is scanned once. With
    `allow_empty=False` an empty payload raises before anything is written.
    """
    base = _layer_dir(root, layer)
    if not allow_empty and df.isEmpty():
        raise EmptyPayloadError(f"refusing to publish an empty {layer} layer")
    return write_dataset(df, base, fmt, partition_by, options)


def layer_location(spark: SparkSession, root: str, layer: str) -> str | None:
    """Path of the layer's current complete version, or None if it was never written."""
    return current_slot(spark, root, layer)[0]


def read_layer(
    spark: SparkSession,
    root: str,
    layer: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Reads the current version of a layer. A layer never written reads as no rows when a
    schema is given, and raises otherwise."""
    return read_dataset(spark, _layer_dir(root, layer), fmt, schema, options)
