"""Questions about paths, answered by the file system that Spark itself uses for them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists. Any other trouble with the store (access, network) is raised, never read as absent."""
    files, place = _file_system(spark, path)
    return files.exists(place)


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Whether some path matches a pattern such as ``/table/part=*``."""
    files, place = _file_system(spark, pattern)
    return bool(files.globStatus(place))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below a path."""
    files, place = _file_system(spark, path)
    return files.getContentSummary(place).getLength()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if there is no such folder."""
    files, place = _file_system(spark, path)
    return [child.getPath().getName() for child in files.listStatus(place)] if files.exists(place) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds. Only for folders that the calling job made itself in the same run."""
    files, place = _file_system(spark, path)
    files.delete(place, True)
