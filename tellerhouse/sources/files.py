"""Directory listing and metadata file I/O. Uses the Hadoop FileSystem API to support any storage Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and with ``..`` segments resolved."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_inside(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, directory).rstrip('/')}/"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or ``[]`` if it is missing. Hidden entries are skipped, as in Spark."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Write a small file atomically by renaming a temporary file, failing if the target already exists."""
    file_system, target_path = resolve_hadoop_path(spark, f"{directory}/{name}")
    temp_path = f"{directory}/_draft-{uuid4().hex}"
    create_file(spark, temp_path, text.encode())
    if file_system.exists(target_path) or not file_system.rename(
        resolve_hadoop_path(spark, temp_path)[1], target_path
    ):
        raise FileExistsError(f"{directory}/{name} has already been written")
