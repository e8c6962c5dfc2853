"""File listing and marker file helpers for any Hadoop-compatible filesystem. None of them deletes files."""

from pyspark.sql import SparkSession

# Written last to mark a directory as complete. Spark readers ignore names that start with "_".
FINISHED_MARKER = "_FINISHED"

# Writer option that disables Hadoop's _SUCCESS file, for directories that use FINISHED_MARKER or need no marker.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def compression(spark: SparkSession) -> dict[str, str]:
    """Return the Parquet writer option for Zstandard, unless the session sets a codec. Snappy cannot compress IDs."""
    return (
        {}
        if spark.conf.get("spark.sql.parquet.compression.codec", None)
        else {"parquet.compression": "zstd"}
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, in ascending order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files Spark would read at a path: the file itself, or the directory's non-hidden files."""
    return sorted(get_data_file_sizes(spark, path))


def get_data_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of each non-hidden file, keyed by path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    sizes = {
        status.getPath().toString(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    return {
        file_path: size
        for file_path, size in sizes.items()
        if not get_path_name(file_path).startswith(("_", "."))
    }


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory exists and contains any non-hidden entries."""
    fs, data_glob = _resolve_hadoop_path(spark, f"{folder}/[^_.]*")
    return bool(fs.globStatus(data_glob))


def get_path_name(path: str, levels_up: int = 0) -> str:
    """Return the last path component, or the one `levels_up` levels above it."""
    return path.split("/")[-1 - levels_up]


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read only the first line of a UTF-8 file, even if it is blank. Return None for an empty file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream_reader = _get_java_class(spark, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    reader = _get_java_class(spark, "java.io.BufferedReader")(stream_reader)
    try:
        line = reader.readLine()
        return line and line.removeprefix("\N{BYTE ORDER MARK}")
    finally:
        reader.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
