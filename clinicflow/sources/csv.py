"""Headed CSV in and out, every column as text.

Spark's CSV writer trims values by default, which would erase the padding the
cleaning rules exist to remove, so both whitespace options are turned off.
Doubled quotes are the escape, as in the exports. ``multiLine`` is opt-in:
it allows quoted line breaks but stops Spark from splitting a file across
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

#: Rows in one compressed file, which a single task reads.
MAX_COMPRESSED_ROWS = 1_000_000


def read_csv_text(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read headed CSV (a file or a folder of part files) with all columns as strings.

    Empty fields read as NULL; padding, case and Unicode are kept as written.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("sep", delimiter)
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, delimiter: str = ",", compression: str = "none") -> None:
    """Write ``df`` as headed CSV part files under ``path``, replacing what is there.

    Surrounding spaces are kept; values with delimiters or quotes are quoted
    and inner quotes doubled; NULL is written as an empty field. Each file of a
    ``compression`` such as ``gzip`` is read by one task, so files then hold a
    million rows at most.
    """
    (
        df.write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .option("compression", compression)
        .option("maxRecordsPerFile", 0 if compression == "none" else MAX_COMPRESSED_ROWS)
        .option("sep", delimiter)
        .csv(path)
    )
