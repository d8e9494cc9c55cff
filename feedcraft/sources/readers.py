"""Readers for the file formats feeds arrive in.

Every reader returns a lazy DataFrame; nothing is collected.  Text feeds are
read with every column as a string so that validation, not the reader,
decides what a bad value is.
"""

from __future__ import annotations

import csv
import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcraft.operators.schema import MissingColumnsError


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet`` (file or directory)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of one text file, however it is compressed; None if it is empty."""
    java, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = java.org.apache.hadoop.fs.Path(java.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = java.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = codec.createInputStream(stream) if codec else stream
        return java.java.io.BufferedReader(java.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The different headers of the CSV files in ``path``, trimmed, each with its files.

    Only the first block of each file is read, by several threads at a time.
    """
    files = spark.read.text(path).inputFiles()
    headers = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for file, line in zip(files, pool.map(lambda file: _first_line(spark, file), files)):
            if line is not None:
                names = next(csv.reader([line.removeprefix("\ufeff")]), [])
                headers[tuple(name.strip() for name in names)].append(file)
    return dict(headers)


def read_csv_by_header(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Text ``columns`` of CSV files that each have a header of their own, in any order and with other columns.

    An error names every column that some file lacks.  An empty field is NULL and a quoted empty one is empty
    text; all other text stays as it is, but for line breaks, which end a row even when quoted.
    """
    headers = csv_headers(spark, path)
    missing = [c for c in columns if any(c not in header for header in headers)]
    if missing:
        raise MissingColumnsError(missing, path)
    parts = []
    for header, files in headers.items():
        # Positions stand in for names, which a header may repeat in columns that are not wanted.
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        reader = spark.read.schema(schema).option("header", True).option("escape", '"').option("nullValue", "\0")
        parts.append(reader.csv(files).select(*[F.col(f"_c{header.index(c)}").alias(c) for c in columns]))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reduce(DataFrame.unionByName, parts)


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV with a header and inferred column types; no null marker, so ``NA`` stays text.

    Quoted fields may hold commas and doubled quotes, and with ``multi_line`` also line breaks; each file
    is then read by one task.
    """
    return (
        spark.read.option("header", True).option("inferSchema", True)
        .option("multiLine", multi_line).option("escape", '"').csv(path)
    )


def read_csv_typed(
    spark: SparkSession, path: str, schema: T.StructType | str, date_format: str, mode: str = "FAILFAST"
) -> DataFrame:
    """CSV with a header read by a declared schema and date pattern; FAILFAST stops on a malformed row."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", mode)
        .option("dateFormat", date_format)
        .csv(path)
    )


def _text_twin(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_json_typed(spark: SparkSession, path: str, ddl: str, date_format: str) -> DataFrame:
    """JSON lines typed by a DDL schema and a date pattern.

    Values may be JSON numbers or the same numbers written as JSON text; both
    are read as text and cast to the declared type, unparseable values NULL.
    """
    schema = T.StructType.fromDDL(ddl)
    raw = spark.read.schema(_text_twin(schema)).json(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            cols.append(F.try_to_date(c, date_format).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c)
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a single string column ``value``."""
    return spark.read.text(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file with its whole text in ``content``; the path is not returned."""
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("content"))


def read_positional_csv(spark: SparkSession, path: str, width: int, keep: dict[int, str], multi_line: bool = False) -> DataFrame:
    """Headerless CSV lines (quoted fields may hold commas and quotes) taken by position.

    With ``multi_line`` quoted fields may also hold line breaks, and each file is read by one task.
    ``keep`` maps zero-based field positions to output names; all are strings.
    """
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = (
        spark.read.schema(schema)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )
    return raw.select(*[F.col(f"_c{i}").alias(name) for i, name in keep.items()])
