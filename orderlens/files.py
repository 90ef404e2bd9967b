"""File system operations that Spark does not expose in its Python API.

They use the Hadoop FileSystem API, so they support any file system that Spark can read.
"""

from pyspark.sql import SparkSession

# Folders created by this process. Only these are ever deleted.
_own_folders: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    status = fs.getFileStatus(hadoop_path)
    if not status.isDirectory():
        raise NotADirectoryError(folder)
    # Fetch all paths as a single string to avoid a JVM round trip per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return f",{listing}".split(f",{status.getPath()}/")[1:]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    return read_bytes(spark, path).decode()


def create_managed_folder(
    spark: SparkSession, folder: str, temporary: bool = False
) -> None:
    """Create a folder, failing if it exists. Temporary folders are deleted on application exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    _own_folders.add(folder)
    if temporary:
        fs.deleteOnExit(hadoop_path)


def remove_managed_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder only if this process created it with ``create_managed_folder``."""
    if folder in _own_folders:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
        _own_folders.discard(folder)
