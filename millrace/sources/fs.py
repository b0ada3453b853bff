"""Small file-system helpers on the Hadoop file system of a path (local, HDFS, S3, ...).

Only metadata operations run here (existence, listing, rename, header lines); data always
moves through Spark readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` of ``path`` and the path itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def locate_files(spark: SparkSession, folder: str, file_glob: str | None) -> tuple[str, dict[str, str]]:
    """The path and reader options for the files of ``folder`` that match ``file_glob``.

    A table's name may stand for one file or for a folder of part files; either is read by its
    own path.  Spark's filter on file names is only for real patterns: it finds nothing in a
    folder of part files, and it fails if a partitioned table lies beside the file.
    """
    if not file_glob:
        return folder, {}
    inner = f"{folder.rstrip('/')}/{file_glob}"
    fs, p = hadoop_path(spark, inner)
    if not fs.exists(p):
        return folder, {"pathGlobFilter": file_glob}
    # A stream only takes a single file if its path is written as a pattern.
    return (inner if fs.getFileStatus(p).isDirectory() else f"{folder.rstrip('/')}/{{{file_glob}}}"), {}


def move_file(spark: SparkSession, source: str, target_dir: str, new_name: str | None = None) -> None:
    """Move one file into ``target_dir``, keeping its name unless ``new_name`` is given."""
    fs, src = hadoop_path(spark, source)
    _, dst_dir = hadoop_path(spark, target_dir)
    fs.mkdirs(dst_dir)
    name = new_name or src.getName()
    fs.rename(src, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst_dir, name))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it does not exist)."""
    fs, p = hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file that isn't blank, or an empty text."""
    fs, p = hadoop_path(spark, path)
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        line = reader.readLine()
        while line is not None and not line.strip():
            line = reader.readLine()
        return line or ""
    finally:
        reader.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as one that only holds a header."""
    fs, p = hadoop_path(spark, path)
    stream = fs.create(p)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
