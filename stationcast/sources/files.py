"""I/O for small metadata files, using the same Hadoop file systems as Spark's tables."""

import json
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return `location` as a full URI, resolving bare paths against the default file system."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def create_folder(spark: SparkSession, location: str) -> str:
    """Create the folder `location` if it doesn't exist, and return its full URI."""
    filesystem, path = hadoop_path(spark, location)
    filesystem.mkdirs(path)
    return qualified_uri(spark, location)


def write_json(spark: SparkSession, location: str, content: Any) -> None:
    """Write `content` as JSON, overwriting any existing file."""
    filesystem, path = hadoop_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> Any:
    """Parse a JSON file, or return None if it is missing or malformed (e.g. a partial write)."""
    filesystem, path = hadoop_path(spark, location)
    if not filesystem.exists(path):
        return None
    stream = filesystem.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
