"""File utilities that work on any Hadoop-compatible file system available to Spark."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Map each name in `folder` to its modification time in epoch seconds. A missing folder yields an empty dict."""
    fs, hadoop_path = _locate(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in statuses
    }


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map the name of each file directly in `folder` to its size in bytes."""
    fs, hadoop_path = _locate(spark, folder)
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    }


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def move_into_place(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the completed file or directory `draft` to `path`, never overwriting an existing path."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(_locate(spark, draft)[1], hadoop_path):
        raise FileExistsError(
            f"{path} could not be created; is another job writing there?"
        )


def add_partitions(df: DataFrame, folder: str, partition_column: str) -> None:
    """Add a Parquet partition for each `partition_column` value not yet in `folder`. Each is added atomically."""
    spark = df.sparkSession
    prefix = f"{partition_column}="
    existing_names = {
        name
        for name in list_modification_times(spark, folder)
        if not name.startswith(("_", "."))
    }
    if not all(name.startswith(prefix) for name in existing_names):
        raise ValueError(
            f"{folder} holds files that are not partitioned by {partition_column}"
        )
    staging_dir = f"{folder}/_drafts/{uuid.uuid4().hex}"
    df.write.partitionBy(partition_column).parquet(staging_dir)
    for name in sorted(
        list_modification_times(spark, staging_dir).keys() - existing_names
    ):
        if name.startswith(prefix):
            move_into_place(spark, f"{staging_dir}/{name}", f"{folder}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or replace a small text file, so readers never see a partial write."""
    fs, hadoop_path = _locate(spark, path)
    scheme = fs.getUri().getScheme()
    if scheme == "file":
        # Use the raw file system, since a checksum file could not be replaced atomically with the data file.
        fs = (
            getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
            .getLocal(fs.getConf())
            .getRawFileSystem()
        )
    # Object store writes are already atomic; file systems need a temporary file and a rename.
    needs_rename = scheme in ("file", "hdfs", "viewfs")
    write_path = (
        _locate(spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")[1]
        if needs_rename
        else hadoop_path
    )
    stream = fs.create(write_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if needs_rename and not fs.rename(write_path, hadoop_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            write_path, hadoop_path, rename_options
        )
