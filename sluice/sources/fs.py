"""Small file-system steps through Hadoop's FileSystem API, so any Hadoop URI works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file unless it exists; False when it already did (exclusive on HDFS)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    try:
        fs.create(p, False).close()
    except Exception as err:
        if "FileAlreadyExists" in str(err) or "already exists" in str(err):
            return False
        raise
    return True


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic on HDFS and local disks; object stores copy instead (see the topic notes)."""
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Base names of the paths matching a glob pattern (a directory listing, not a data scan)."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath().getName()) for s in (found or []))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small metadata file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def parent_and_name(path: str) -> tuple[str, str]:
    stripped = path.rstrip("/")
    cut = stripped.rfind("/")
    return stripped[:cut], stripped[cut + 1 :]


def files_below(spark: SparkSession, folder: str) -> dict[str, int]:
    """Sizes of all files below a folder by their path within it; none if it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return {}
    found, below, root = {}, fs.listFiles(p, True), fs.getFileStatus(p).getPath().toString().rstrip("/") + "/"
    while below.hasNext():
        status = below.next()
        found[status.getPath().toString().removeprefix(root)] = status.getLen()
    return found


def delete(spark: SparkSession, folder: str) -> None:
    """Delete a folder and what is in it; only for folders that the calling run made."""
    fs, p = _fs(spark, folder)
    fs.delete(p, True)
