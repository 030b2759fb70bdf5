"""Scan of a folder of uploaded CSV files whose headers are not known in advance.

Each file keeps its own header, so the folder cannot be read as one CSV
table. Distributed reads answer everything without collecting files:

* the listing of Spark's own file index, which also finds empty files that the
  readers skip;
* the first line of each file from the text source, with those after it while a
  quote is open, split by Spark's CSV parser;
* the number of data records per file from the CSV reader with ``header``
  and ``multiLine`` on, so quoted commas and line breaks count correctly.

Damaged files don't stop the scan: the readers skip them, and they are reported.
"""

from __future__ import annotations

import gzip
import io
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from givelens.session import checkpoint_root

# Cell put behind a header line; it is missing from the parsed cells if an
# open quote swallows it.
END = "\x01"
UNPACK_BYTES = 1 << 20


def header_cells(line: Column, width: int) -> Column:
    """Cells of a CSV line of at most ``width`` cells; null if a quote is not closed."""
    schema = ", ".join(f"c{i} STRING" for i in range(width + 1))
    parsed = F.from_csv(F.concat(line, F.lit(f",{END}")), schema, {"escape": '"'})
    cells = F.transform(F.array(parsed), lambda p: F.array(*[F.coalesce(p[f"c{i}"], F.lit("")) for i in range(width + 1)]))[0]
    end = F.array_position(cells, END)
    return F.when(end > 0, F.slice(cells, 1, F.greatest(end - 1, F.lit(0)).cast("int")))


def with_whole_headers(header: DataFrame, text: DataFrame) -> DataFrame:
    """``header`` (path, _header) with the lines that follow a header's first while a quote is open.

    A quote that is never closed leaves the first line alone. Only the files
    in question are read again, each by one task, as a file with quoted line
    breaks must be.
    """
    quotes = F.regexp_count("value", F.lit('"'))
    unfinished = header.filter(F.regexp_count("_header", F.lit('"')) % 2 == 1).select("path")
    if unfinished.isEmpty():
        return header
    so_far = Window.partitionBy("path").orderBy("_place")
    lines = text.join(unfinished, "path", "left_semi").select("path", "value", F.struct("_start", "_order").alias("_place"))
    lines = lines.withColumn("_closed", F.sum(quotes).over(so_far) % 2 == 0)
    ends = lines.filter("_closed").groupBy("path").agg(F.min("_place").alias("_end"))
    parts = lines.join(ends, "path").filter("_place <= _end").groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("_place", "value"))).alias("_parts")
    )
    whole = parts.select("path", F.array_join("_parts.value", "\n").alias("_whole"))
    return header.join(whole, "path", "left").select("path", F.coalesce("_whole", "_header").alias("_header"))


def unpacks(content: Column) -> Column:
    """Whether a gzip file can be unpacked to its end."""

    def whole(packed: bytes) -> bool:
        try:
            with gzip.GzipFile(fileobj=io.BytesIO(packed)) as file:
                while file.read(UNPACK_BYTES):
                    pass
        except (OSError, EOFError, zlib.error):
            return False
        return True

    @F.arrow_udf("boolean")
    def check(contents: pa.Array) -> pa.Array:
        return pa.array([whole(c.as_py()) for c in contents], pa.bool_())

    return check(content)


def scan_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file below ``folder``: its path, header names, number of
    header cells, number of data lines and an error text for files that
    cannot be read (columns and lines are then null)."""
    checkpoint_root(spark)
    path = F.col("_metadata.file_path").alias("path")

    def reader() -> DataFrameReader:
        return spark.read.option("recursiveFileLookup", True).option("ignoreCorruptFiles", True)

    content = reader().format("binaryFile").load(folder)
    listed = spark.createDataFrame([(p.replace("file:///", "file:/", 1),) for p in content.inputFiles()], "path STRING")
    files = listed.join(content.select(path, "length"), "path", "left")
    packed = reader().format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    packed = packed.select(path, unpacks("content").alias("_unpacks"))
    text = reader().text(folder).select(
        "value", path, F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_order")
    )
    header = text.filter(F.col("_start") == 0).groupBy("path").agg(F.min_by("value", "_order").alias("_header")).checkpoint()
    header = with_whole_headers(header, text)
    width = header.agg(F.max(F.regexp_count("_header", F.lit(",")))).first()[0] or 0
    records = (
        reader().schema("value STRING").option("header", True).option("multiLine", True).option("escape", '"').csv(folder)
        .select(path).groupBy("path").agg(F.count(F.lit(1)).alias("_records"))
    )
    j = files.join(packed, "path", "left").join(header, "path", "left").join(records, "path", "left")
    j = j.withColumn("_cells", header_cells(F.col("_header"), width + 1))
    error = (
        F.when(F.coalesce("length", F.lit(0)) == 0, "empty file")
        .when(~F.col("_unpacks"), "damaged file")
        .when(F.col("_header").isNull(), "no header line")
        .when(F.col("_cells").isNull(), "unbalanced quotes in header")
    )
    readable = F.col("error").isNull()
    return j.withColumn("error", error).select(
        "path",
        F.when(readable, F.size("_cells")).cast("int").alias("columns"),
        F.when(readable, F.coalesce(F.col("_records"), F.lit(0))).cast("bigint").alias("lines"),
        F.when(readable, F.col("_cells")).alias("headers"),
        "error",
    )
