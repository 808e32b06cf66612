"""Where jobs keep their outputs, fitted state and stream progress.

The root is the shared folder the session names in ``spark.checkpoint.dir``
(or the folder given to ``SparkContext.setCheckpointDir``), so every executor
and a restarted job see the same files. Each input data folder gets its own
subfolder, named from its path, so jobs over different inputs never mix.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession


def workspace_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # setCheckpointDir adds a per-application subfolder; keep the shared parent.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "no shared storage folder: set spark.checkpoint.dir to a folder all executors can reach"
        )
    return root.rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def files_signature(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files under ``paths``: names, sizes and modification times.

    Costs one listing per path, never a read of the data, so it can tell
    whether stored results still match their inputs at any data size.
    """
    digest = hashlib.sha1()
    for path in paths:
        p, fs = hadoop_path(spark, path)
        if not fs.exists(p):
            digest.update(f"{path}:missing;".encode())
            continue
        entries = []
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
            digest.update(b";")
    return digest.hexdigest()


class Workspace:
    """Storage of one input data folder's derived tables."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        base = root.rstrip("/") if root else workspace_root(spark)
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
        label = re.sub(r"[^A-Za-z0-9_.-]", "_", data_dir.rstrip("/").rsplit("/", 1)[-1]) or "data"
        self.base = f"{base}/squall/{label}-{digest}"

    def path(self, *parts: str) -> str:
        return "/".join([self.base, *parts])

    def done(self, *parts: str) -> bool:
        """True when a table was written completely (its commit marker exists)."""
        return path_exists(self.spark, self.path(*parts, "_SUCCESS"))

    def write(self, df: DataFrame, *parts: str) -> DataFrame:
        """Write ``df`` as Parquet, replacing any earlier table, and read it back.

        Reading back cuts the lineage: later stages start from the stored rows.
        """
        target = self.path(*parts)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    def read(self, *parts: str) -> DataFrame:
        return self.spark.read.parquet(self.path(*parts))

    def stage(self, build, name: str, inputs: list[str]) -> DataFrame:
        """A derived table stored once per version of its input files.

        ``build`` returns the DataFrame to store; it is called only when no
        complete copy exists for the current signature of ``inputs`` (file
        names, sizes and modification times) and library version, so repeated
        jobs over unchanged inputs read the stored rows instead of recomputing them.
        """
        from squall import __version__

        key = hashlib.sha1(
            f"{__version__}|{files_signature(self.spark, list(inputs))}".encode()
        ).hexdigest()[:16]
        parts = ("stage", name, key)
        if self.done(*parts):
            return self.read(*parts)
        return self.write(build(), *parts)

    def write_text(self, text: str, *parts: str) -> None:
        """Store a small text value (fitted state as JSON) as a one-row table."""
        df = self.spark.createDataFrame([(text,)], "value string")
        df.coalesce(1).write.mode("overwrite").parquet(self.path(*parts))

    def read_text(self, *parts: str) -> str | None:
        if not self.done(*parts):
            return None
        row = self.read(*parts).first()
        return None if row is None else row["value"]
