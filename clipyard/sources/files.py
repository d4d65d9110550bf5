"""File utilities for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so the catalog and file reader resolve it identically."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths as one string, since a Py4J call costs more than listing a file.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    file_system, source_path = _get_fs_and_path(spark, source)
    _, destination_path = _get_fs_and_path(spark, destination)
    if file_system.exists(destination_path):
        raise FileExistsError(destination)
    if not file_system.rename(source_path, destination_path):
        raise OSError(f"Could not rename {source} to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if the path already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class OwnedFolder:
    """A directory created and owned by this object. The library never deletes other directories."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._target = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._target):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._target)

    def remove(self) -> None:
        self._file_system.delete(self._target, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._target)
