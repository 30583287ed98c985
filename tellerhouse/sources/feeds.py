"""Read CSV feeds from the source systems and export CSV reports for spreadsheet users.

Feeds are parsed permissively. Fields map to columns by position, regardless of the header. Empty, missing and
malformed fields become null, and any number of extra fields are dropped.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerhouse.functions.times import delivery_date

CSV_GLOB = "*.csv"
_FILE_LISTING_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": CSV_GLOB}
# Lines never contain a carriage return, so with this separator the reader only drops headers and blank lines.
_WHOLE_LINE_OPTIONS = {"header": True, "sep": "\r", "quote": ""}
# Spark's parser fails in any mode on a line with more fields than this, such as a file that lost its line breaks.
_MAX_PARSER_FIELDS = 20_480
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_PATTERN = rf"(?>{_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"
_RECORD_PATTERN = rf"(?s)(?:(?<![^,\r\n]){_QUOTED_FIELD_PATTERN}|[^,\r\n]++|,)++"
# Spreadsheets expect doubled quotes, and leading and trailing whitespace is significant.
_CSV_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _truncate_fields(line: Column, max_fields: int) -> Column:
    """Truncate a line to ``max_fields`` fields. A field with a stray opening quote is escaped so it stays one field."""
    prefix = F.regexp_extract(
        line, rf"(?s)^(?:{_FIELD_PATTERN}(?:,|\z)){{1,{max_fields}}}", 0
    )

    def quote_if_malformed(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.regexp_replace(field, r'["\\]', r"\\$0"), F.lit('"')
        )
        return F.when(
            field.startswith('"') & ~field.rlike(rf"(?s)^{_QUOTED_FIELD_PATTERN}\z"),
            quoted,
        ).otherwise(field)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(prefix, F.lit(rf"(?s)({_FIELD_PATTERN})(?:,|\z)")),
            quote_if_malformed,
        ),
        ",",
    )


def _parse_csv_line(line_column: str, schema: StructType) -> Column:
    """Parse a CSV line into a struct, truncating it first only if it could exceed the parser's field limit."""
    within_limit = F.octet_length(line_column) < _MAX_PARSER_FIELDS
    bounded_line = F.when(within_limit, F.col(line_column)).otherwise(
        _truncate_fields(F.col(line_column), len(schema))
    )
    return F.from_csv(bounded_line, schema.simpleString()).alias("fields")


def read_feed(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    multiline: bool = False,
    pattern: str = CSV_GLOB,
) -> DataFrame:
    """Read CSV files with headers into one DataFrame. A path is a file, a glob or a directory to search recursively.

    Set ``multiline`` only for a source that puts line breaks inside quoted fields, because Spark can then no
    longer split a large file across tasks. If such a source also has a line over the parser's field limit, each of
    its files must fit in a task's memory. ``pattern`` filters the files by name, such as ``*.csv.gz``.
    """
    reader = spark.read.options(**_FILE_LISTING_OPTIONS).option(
        "pathGlobFilter", pattern
    )
    exceeds_limit = (F.octet_length("value") >= _MAX_PARSER_FIELDS) & (
        F.regexp_count("value", F.lit(",")) >= _MAX_PARSER_FIELDS
    )
    if not multiline:
        lines = reader.options(**_WHOLE_LINE_OPTIONS).csv(path, schema="line string")
    elif reader.text(path).filter(exceeds_limit).isEmpty():
        return reader.csv(path, schema=schema, header=True, multiLine=True)
    else:
        records = F.posexplode(
            F.regexp_extract_all("value", F.lit(_RECORD_PATTERN), 0)
        ).alias("number", "line")
        lines = (
            reader.text(path, wholetext=True)
            .select(records)
            .filter("number > 0 AND trim(line) != ''")
        )
    return lines.select(_parse_csv_line("line", schema)).select("fields.*")


def stream_feed(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Stream CSV files with headers from a directory tree, adding each row's source path as ``file_name``."""
    lines = spark.readStream.options(
        **_FILE_LISTING_OPTIONS, **_WHOLE_LINE_OPTIONS
    ).csv(directory, schema="line string")
    parsed = lines.select(_parse_csv_line("line", schema)).select("fields.*")
    return with_source_file(parsed).withColumnRenamed("source_file", "file_name")


def list_feed_files(
    spark: SparkSession, path: str, pattern: str = CSV_GLOB
) -> DataFrame:
    """List the file paths that :func:`read_feed` would read, as ``file_name``, without opening the files."""
    files = (
        spark.read.format("binaryFile")
        .options(**_FILE_LISTING_OPTIONS)
        .load(path, pathGlobFilter=pattern)
    )
    return files.select(F.col("_metadata.file_path").alias("file_name"))


def with_source_file(df: DataFrame) -> DataFrame:
    """Add ``source_file``: the path of the file that each row was read from."""
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def with_ingest_date(df: DataFrame, path_column: str) -> DataFrame:
    """Add ``ingest_date``: the delivery date in each row's file path, or null if the path has no date."""
    return df.withColumn("ingest_date", delivery_date(path_column))


def with_ingest_ts(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add ``ingest_ts``: a single load timestamp for all rows, defaulting to the write time."""
    return df.withColumn(
        "ingest_ts", F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    )


def parse_feed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV files stored as rows of ``file_name``, ``line_no`` and ``line_text``.

    Each file's first line is skipped as its header. Each remaining non-blank line produces one row, with its file's
    ``ingest_date``.
    """
    records = lines.filter((F.col("line_no") != 1) & (F.trim("line_text") != ""))
    parsed = records.select("file_name", _parse_csv_line("line_text", schema))
    return with_ingest_date(parsed, "file_name").select("fields.*", "ingest_date")


def export_top_csv(
    report: DataFrame, path: str, order_by: list[Column], limit: int
) -> None:
    """Overwrite ``path`` with a single sorted CSV file containing a header and the report's top ``limit`` rows."""
    report.orderBy(*order_by).limit(limit).write.options(**_CSV_EXPORT_OPTIONS).csv(
        path, mode="overwrite"
    )


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file written by :func:`export_top_csv`."""
    return spark.read.options(**_CSV_EXPORT_OPTIONS).csv(
        path, schema=schema, multiLine=True
    )
