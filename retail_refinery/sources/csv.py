"""CSV input and output for raw and cleaned tables.

Reading binds columns by header name, keeps every field as exact text (leading zeros, case,
spaces, accents) and turns the missing-value tokens into nulls; a schema then coerces the text
with the package's strict parsers. Quoted fields may hold commas, doubled quotes and line
breaks. Line breaks inside fields need ``multi_line=True`` (the default), which reads each file
in one task, so large exports should arrive as many files.
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from retail_refinery.functions.parse import parse_amount, parse_timestamp
from retail_refinery.functions.text import nullify_missing

#: Files whose headers are read at once.
HEADER_READERS = 32

_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _coerce(name: str, data_type) -> F.Column:
    text = nullify_missing(F.col(name))
    if isinstance(data_type, StringType):
        return text.alias(name)
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text).alias(name)
    if isinstance(data_type, DoubleType):
        return parse_amount(text).alias(name)
    if isinstance(data_type, (LongType, IntegerType)):
        return F.when(parse_amount(text) == F.floor(parse_amount(text)), parse_amount(text)).cast(data_type).alias(name)
    if isinstance(data_type, BooleanType):
        lowered = F.lower(text)
        return F.when(lowered == "true", True).when(lowered == "false", False).alias(name)
    return text.try_cast(data_type).alias(name)


def literal_path(path: str) -> str:
    """``path`` as a pattern that matches only itself, whatever brackets or stars its name has."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _header(spark: SparkSession, path: str) -> str:
    """The first line with text of a file, with its quoted line breaks; the rest isn't read."""
    java = spark.sparkContext._jvm
    file, conf = java.org.apache.hadoop.fs.Path(path), spark._jsparkSession.sessionState().newHadoopConf()
    codec = java.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    stream = file.getFileSystem(conf).open(file)
    reader = java.java.io.BufferedReader(java.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        line = reader.readLine()
        while line is not None and not line.strip():
            line = reader.readLine()
        while line is not None and line.count('"') % 2 and (more := reader.readLine()) is not None:
            line += "\n" + more
        return line or ""
    finally:
        reader.close()


def _header_schema(header: str) -> StructType:
    """Text columns named by a header. Names that repeat get their place added, missing ones are ``_c0`` etc."""
    names = next(csv.reader([header.lstrip("\ufeff")], doublequote=True), [])
    lowered = [n.lower() for n in names]
    unique = [f"_c{i}" if not n else n if lowered.count(n.lower()) == 1 else f"{n}{i}" for i, n in enumerate(names)]
    return StructType([StructField(n, StringType()) for n in unique])


def _files_by_header(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    """Files grouped by their header line. Those without text are left out."""
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        headers = list(readers.map(lambda f: _header(spark, f), files))
    groups: dict[str, list[str]] = {}
    for file, header in zip(files, headers, strict=True):
        if header:
            groups.setdefault(header, []).append(literal_path(file))
    return groups


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    columns: list[str] | None = None,
    multi_line: bool = True,
    same_header: bool = False,
) -> DataFrame:
    """Read CSV files, each with a header line of its own.

    Spark takes the header of one file for all, so files whose columns differ in order are read
    apart and united by name. To find them, the first line of each file is read beforehand;
    ``same_header=True`` leaves that out for files that are known to agree.

    With ``schema``, its columns are selected by header name and coerced to its types; with
    ``columns``, those columns are selected as text; otherwise every column is returned as text.
    Missing-value tokens are null in every case."""
    reader = (
        spark.read.format("csv")
        .options(**_TEXT_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("inferSchema", "false")
    )
    # Spark finds columns itself only in files whose names are no patterns, so it is told them.
    files = sorted(unquote(f) for f in spark.read.text(path).inputFiles())
    if same_header:
        files = next(([f] for f in files if _header(spark, f)), [])
    groups = _files_by_header(spark, files)
    if same_header or len(groups) == 1:
        groups = dict.fromkeys(groups, path)
    parts = [reader.schema(_header_schema(header)).load(found) for header, found in groups.items()]
    wanted = schema.names if schema is not None else columns or []
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts or [spark.createDataFrame([], _header_schema(",".join(wanted)))])
    if schema is not None:
        return raw.select(*[_coerce(f.name, f.dataType) for f in schema.fields])
    names = columns if columns is not None else raw.columns
    return raw.select(*[nullify_missing(F.col(c)).alias(c) for c in names])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing earlier output.

    Nulls become empty fields, fields with commas, quotes or line breaks are quoted with inner
    quotes doubled, surrounding spaces are kept, and zone-less timestamps are written as
    ``YYYY-MM-DD HH:MM:SS`` with fractional seconds only when present. Doubles are written in a
    form that parses back to the same value."""
    columns = []
    for field in df.schema.fields:
        if isinstance(field.dataType, TimestampNTZType):
            # A plain cast keeps the local time; formatting would pass through the session's zone.
            columns.append(F.col(field.name).cast("string").alias(field.name))
        else:
            columns.append(F.col(field.name))
    (
        df.select(*columns)
        .write.mode("overwrite")
        .format("csv")
        .options(**_TEXT_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .save(path)
    )
