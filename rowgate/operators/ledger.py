"""A stored list of the files that have been loaded, so that a load takes each file once.

Every load adds one folder, written only after the load's rows are in all their
targets. A load that stops earlier leaves no entry, and its files are new to the
next one. Running a load again replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.workspace import join, path_exists


class FileLedger:
    """The ledger in folder ``path``; ``schema`` (DDL text) names its columns, ``key`` the one that tells files apart."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str = "file_id"):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        self.columns = spark.createDataFrame([], schema).columns

    def entries(self) -> DataFrame:
        """All listed files, with the ``load`` that took them."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], f"{self.schema}, load string")
        return self.spark.read.schema(f"{self.schema}, load string").parquet(self.path)

    def new_files(self, files: DataFrame) -> DataFrame:
        """The files that no finished load has taken."""
        return files.join(self.entries().select(self.key), self.key, "left_anti")

    def add(self, load: str, files: DataFrame) -> None:
        """List the files of a load whose rows are all written."""
        files.select(*self.columns).write.mode("overwrite").parquet(join(self.path, f"load={load}"))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """``file_id``, ``lines``, ``print``: equal prints mean equal numbered lines.

    A print joins two independent 64-bit hashes of each line, combined by XOR, so
    no line's text is shuffled and a huge file costs one partial row per task. A
    line number that a file repeats counts once.
    """
    number_first = F.xxhash64("line_no", "line").alias("a")
    text_first = F.xxhash64(F.lit("second"), "line", "line_no").alias("b")
    return lines.select("file_id", "line_no", number_first, text_first).distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.concat_ws(":", F.hex(F.bit_xor("a")), F.hex(F.bit_xor("b"))).alias("print"))


def repeated_files(files: DataFrame, earlier: DataFrame) -> DataFrame:
    """``files`` with ``repeats``: the first file of the same source with the same lines, or NULL.

    Both tables have file_id, source_name, arrived_at, lines and print. First means
    by arrival, then by id; a file may repeat an ``earlier`` one or one beside it.
    """
    same = ["source_name", "lines", "print"]
    place = F.struct("arrived_at", "file_id")
    every = earlier.select("file_id", "arrived_at", *same).unionByName(files.select("file_id", "arrived_at", *same))
    first = every.groupBy(*same).agg(F.min(place).alias("first"))
    return files.join(first, same, "left").withColumn(
        "repeats", F.when(F.col("first.file_id") != F.col("file_id"), F.col("first.file_id"))).drop("first")
