"""Where jobs keep the tables and model bundles they write.

Jobs write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at storage every executor
can reach. It is set when the session is built.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session, from ``spark.checkpoint.dir`` when set."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            f"set {CHECKPOINT_CONF} when building the session, to a folder that the driver and all executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def dataset_root(spark: SparkSession, tables_dir: str) -> str:
    """Output folder for jobs over one input folder; reruns overwrite their own outputs."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tag = hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/smogcast/{tag}"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used between stages that reference one result several times, so that it
    is neither recomputed per reference nor lost with an executor. The result
    is written as Parquet (columnar, compressed) under a fresh folder of its
    own and read back. The folder is deleted when the session's process ends.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/smogcast/_materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short tag of the names, sizes and modification times of a table's files."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    files = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        f = it.next()
        files.append(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()[:12]


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))
