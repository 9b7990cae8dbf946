"""Where jobs keep intermediate and output data: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or set with setCheckpointDir).

    On a local-mode session with no such setting, a temporary folder is created and registered
    as the checkpoint folder, which is what tests need. On a cluster the setting is required,
    since a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="strata-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes DataFrame.checkpoint() usable: registers the shared folder if none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root, for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Makes this package importable by Python workers (once per application).

    Python UDFs and mapInPandas functions defined in this package are pickled by reference,
    so executors must be able to import it. The package is zipped and added with addPyFile,
    which Spark distributes to every executor.
    """
    import os
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import strata

    pkg_dir = os.path.dirname(os.path.abspath(strata.__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="strata-pkg-"), "strata.zip")
    with zipfile.ZipFile(out, "w") as z:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".txt")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)
