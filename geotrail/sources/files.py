"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Folder:
    """A Hadoop FileSystem wrapper for directory operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a path is required")
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self.path}/{name}"

    def find(self, pattern: str) -> dict[str, int]:
        """Return the relative paths matching a glob, mapped to their modification times in milliseconds."""
        depth = pattern.count("/") + 1
        return {
            "/".join(
                status.getPath().toString().split("/")[-depth:]
            ): status.getModificationTime()
            for status in self._files.globStatus(self._at(pattern)) or ()
        }

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file, creating parent directories as needed."""
        stream = self._files.create(self._at(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f"{name}.draft"
        self.write_text(temp_name, text)
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination exists."""
        if self._files.exists(self._at(new_name)) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.child(new_name)} was written by another job")

    def remove(self) -> None:
        """Delete the directory recursively. Use only for scratch directories created by this run."""
        self._files.delete(self._hadoop_path(self.path), True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits. Use only for scratch directories created by this run."""
        self._files.deleteOnExit(self._hadoop_path(self.path))

    def _at(self, name: str):
        return self._hadoop_path(self.child(name))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(columns).limit(0)


def read_table(
    spark: SparkSession, path: str, schema: str, subdirs: list[str] | None = None
) -> DataFrame:
    """Read Parquet data with the declared schema and column order, optionally limited to ``subdirs`` of ``path``."""
    if subdirs == []:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema)
    if subdirs is None:
        df = reader.parquet(path)
    else:
        df = reader.option("basePath", path).parquet(
            *(f"{path}/{subdir}" for subdir in subdirs)
        )
    return df.select(StructType.fromDDL(schema).fieldNames())
