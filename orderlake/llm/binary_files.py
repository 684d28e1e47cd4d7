"""Binary file I/O through Spark, so any Hadoop file system works and failed tasks leave no partial output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, substring

from orderlake.storage.files import Folder

FRAME_END = b"\x00"


def write_frames(frames: DataFrame, path: str, suffix: str, *partition_by: str) -> None:
    """Concatenate each task's binary ``frame`` values into files named ``*<suffix>`` in a new directory.

    Every frame must end in ``FRAME_END``. Spark's text writer copies bytes unchanged and appends a line separator to
    each row, so the last byte is stripped and written as that separator. Fails if the directory already exists.
    """
    body = substring("frame", 1, length("frame") - 1).cast("string")
    frames.select(body, *partition_by).write.partitionBy(*partition_by).text(
        path, lineSep=FRAME_END.decode()
    )
    _rename_part_files(frames.sparkSession, path, suffix, depth=len(partition_by))


def read_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Recursively read files matching the glob pattern as ``path, content``. Each task loads one file at a time."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(path).select("path", "content")


def _rename_part_files(spark: SparkSession, path: str, suffix: str, depth: int) -> None:
    folder = Folder(spark, path)
    for status in folder.file_system.globStatus(
        folder.path.suffix("/*" * depth + "/part-*.txt")
    ):
        source_path = status.getPath()
        target_path = source_path.getParent().suffix(
            f"/{source_path.getName().removesuffix('.txt')}{suffix}"
        )
        if not folder.file_system.rename(source_path, target_path):
            raise OSError(f"could not rename {source_path.toString()}")
