"""Hadoop FileSystem helpers for file operations that the DataFrame API lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A path on any file system accessible to the session: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, with special characters escaped."""
        return self._files.makeQualified(self._path).toUri().toString()

    def names(self) -> list[str]:
        """List the names of the directory's direct children."""
        return [
            child.getPath().getName() for child in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories that the caller created."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create this directory, which must not already exist."""
        if self.exists():
            raise FileExistsError(f"{self._path.toString()} exists already")
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not already exist, and mark it for deletion on application exit."""
        self.make_folder()
        self._files.deleteOnExit(self._path)


def listed_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a scan, including empty files. The paths stay in the JVM."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    # Unlike ``Arrays.asList``, this accepts a string array as passed by Py4J.
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    paths_rdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")
