"""The recorder log tree: ``<root>/<user>/<device>/<name>.rec`` text files.

Lines are read with Spark's text source, ``\\n`` as the only line end (a CR
before it is trimmed later with the rest of the white space). The result
has the same layout as a table of log lines: (path, line_no, line), with
1-based line numbers per file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrack.session import ensure_conf

# Characters with a meaning in Hadoop path globs.
_GLOB_SPECIAL = re.compile(r"([\\\[\]{}*?^!-])")


def glob_escape(name: str) -> str:
    """A directory name as a literal inside a path glob."""
    return _GLOB_SPECIAL.sub(r"\\\1", name)


def tree_glob(root: str, user: str | None = None, device: str | None = None) -> str:
    """Glob of the files a backfill reads; user / device filters prune the
    listing before any file is opened."""
    u = glob_escape(user) if user is not None else "*"
    d = glob_escape(device) if device is not None else "*"
    return f"{root.rstrip('/')}/{u}/{d}/*.rec"


def read_log_lines(spark: SparkSession, root: str, user: str | None = None,
                   device: str | None = None) -> DataFrame:
    """(path, line_no, line) of every line of the log-tree files.

    Line numbers come from each line's split offset and position inside the
    split, numbered per file. Spark's file readers skip names that start with
    '_' or '.', so such log files raise an error instead of being left out unseen.
    """
    ensure_conf(spark)
    skipped = _glob_files(spark, tree_glob(root, user, device).removesuffix("*.rec") + "[_.]?*.rec")
    if skipped:
        raise ValueError(f"rename these log files, Spark cannot read names starting with '_' or '.': {skipped[:20]}")
    raw = (spark.read.option("lineSep", "\n").text(tree_glob(root, user, device))
           .select(F.col("_metadata.file_path").alias("_uri"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mono"),
                   F.col("value").alias("line")))
    # file paths come as URIs; decode to plain paths ('+' is literal in paths)
    path = F.url_decode(F.replace(F.regexp_replace(F.col("_uri"), r"^[a-z]+:(//[^/]*)?", ""),
                                  F.lit("+"), F.lit("%2B")))
    w = Window.partitionBy("_uri").orderBy("_block", "_mono")
    return raw.select(path.alias("path"), F.row_number().over(w).cast("bigint").alias("line_no"), "line")


def _glob_files(spark: SparkSession, glob: str) -> list[str]:
    """Paths of the files that match a glob, from the file system's listing."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(glob)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().toUri().getPath() for st in fs.globStatus(pattern) or [] if st.isFile()]


def list_log_files(spark: SparkSession, root: str, user: str | None = None,
                   device: str | None = None) -> DataFrame:
    """Paths of the log-tree files, empty files included.

    File scans skip zero-length files, so the files are listed from the file
    system metadata (the same listing Spark's file index makes), not read.
    """
    return spark.createDataFrame([(p,) for p in _glob_files(spark, tree_glob(root, user, device))], "path string")
