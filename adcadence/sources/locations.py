"""Basic file operations for any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """Return the fully qualified URI, which can also be used outside Spark."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        ]

    def modified_millis(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def state(self) -> str:
        """Return a human-readable fingerprint that changes when files are added or rewritten."""
        summary = self._files.getContentSummary(self._path)
        sizes = f"{summary.getFileCount()} files, {summary.getLength()} bytes"
        return f"{sizes}, modified {self.modified_millis()}"

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file; fail if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


class ManagedFolder(Location):
    """A uniquely named folder created by this run. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/adcadence-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._files.deleteOnExit(self._path)


def input_paths(df: DataFrame) -> DataFrame:
    """Return a DataFrame's input file paths without transferring them from the JVM to Python."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
