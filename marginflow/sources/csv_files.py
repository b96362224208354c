"""A folder of CSV files as a table of lines, for :mod:`marginflow.sources.csv_lines`.

Large files are read by many tasks, each of which sees a block of the file and
not how many lines come before it.  Lines are therefore stored with their place
within the block first; adding up the blocks, of which there are few, then gives
every line its number in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginflow.sources.tables import saved


def scan_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in the ``feed_id=<id>`` folders below ``folder``: file_path, line_no, feed_id, uploaded_at, line.

    Only a line feed ends a line, so a carriage return before it stays.  A file counts as uploaded when it was last changed.
    """
    read = spark.read.schema("value string, feed_id long").option("lineSep", "\n").text(folder)
    lines = saved(read.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "feed_id", F.col("_metadata.file_modification_time").alias("uploaded_at"),
        F.col("value").alias("line")), "csv-lines")
    blocks = lines.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("block")) - F.col("n")
    return (lines.join(blocks.select("file_path", "block", (before + 1 - F.col("first")).alias("shift")), ["file_path", "block"])
            .select("file_path", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "feed_id", "uploaded_at", "line"))
