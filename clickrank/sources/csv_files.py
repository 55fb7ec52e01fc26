"""Parse raw CSV files into typed rows.

Files are represented as a table of ``(file_name, line_no, line)``. File name and line number define event order,
since the log has no timestamps. They also allow per-file headers while large files are still read in parallel.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    struct,
    transform,
    when,
)

from clickrank.functions.csv_fields import (
    is_parseable,
    split_record,
    parse_field,
    unquote,
)
from clickrank.operators.bounded import lookup_join
from clickrank.operators.slicing import with_row_index, with_exclusive_prefix_sum
from clickrank.settings import LABEL_COLUMN
from clickrank.sources.stored import StoredTable
from clickrank.sources.tables import EVENT_TYPES, USER_TYPES
from clickrank.sources.workspace import materialise

FILE_ORDER = ("file_name", "line_no")
EVENTS = "events"
LABELLED = "labelled"
UNLABELLED = "unlabelled"
QUARANTINE = "quarantine"

# Supports up to 2^25 files of 2^38 lines each.
_LINE_BITS = 38


@dataclass(frozen=True)
class CsvSchema:
    """CSV field types, plus the fields that are optional in the header and those that must be non-empty."""

    types: Mapping[str, str]
    optional: Sequence[str] = ()
    never_empty: Sequence[str] = ()


EVENT_CSV = CsvSchema(EVENT_TYPES)
USER_CSV = CsvSchema(
    {**USER_TYPES, LABEL_COLUMN: "string"},
    optional=(LABEL_COLUMN,),
    never_empty=("id",),
)


@dataclass(frozen=True)
class IngestResult:
    """Ingested lines, partitioned by destination table and committed in one atomic write."""

    lines: DataFrame

    def table(self, name: str) -> DataFrame:
        """Return the typed rows of ``EVENTS``, ``LABELLED`` or ``UNLABELLED``, with file name and line number."""
        return self.lines.filter(col("table") == name).drop("table", "ok", "raw")

    def quarantine(self) -> DataFrame:
        """Return ``(file_name, line_no, raw)`` for the lines that failed to parse."""
        return self.lines.filter(col("table") == QUARANTINE).select(*FILE_ORDER, "raw")

    def report(self) -> DataFrame:
        """Return every line with its ``ok`` flag and typed fields."""
        return self.lines.drop("table", "raw")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path``, numbering lines from 1 in each file regardless of input splits.

    A line's number is its position in its split plus the line counts of the file's preceding splits, which
    avoids shuffling the lines.
    """
    metadata = col("_metadata")
    split = struct(
        metadata["file_path"].alias("file_name"),
        metadata["file_block_start"].alias("start"),
    )
    columns = (
        split.alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    lines = materialise(spark.read.text(path).select(*columns))
    splits = materialise(
        lines.groupBy("split").agg(
            count("*").alias("lines"), F.min("place").alias("first_place")
        )
    )
    offsets = with_exclusive_prefix_sum(
        splits.select("*", "split.*"), "file_name", ["start"], col("lines"), "earlier"
    )
    line_no = col("earlier") + col("place") - col("first_place") + 1
    return lookup_join(lines, offsets, "split").select(
        "file_name", line_no.alias("line_no"), "line"
    )


def with_sequence(df: DataFrame) -> DataFrame:
    """Add ``batch_no`` (1-based file index) and ``seq`` (sequence number in file order) to rows read from files."""
    files = with_row_index(
        materialise(df.select("file_name").distinct()), ["file_name"], "file_no"
    )
    seq = shiftleft("file_no", _LINE_BITS) + col("line_no")
    return lookup_join(df, files, "file_name").select(
        *df.columns,
        (col("file_no") + 1).cast("int").alias("batch_no"),
        seq.alias("seq"),
    )


def parse_lines(lines: DataFrame, schema: CsvSchema) -> DataFrame:
    """Parse every non-empty line after its file's header into ``(file_name, line_no, ok, *fields, raw)``.

    ``ok`` is true if the header has the required columns, the line is a well-formed record with as many fields as
    the header, and every field conforms to the schema. Valid lines have a null ``raw``; invalid lines keep their
    text in ``raw`` and have null fields.
    """
    data_lines = lookup_join(lines, _parse_headers(lines, schema), "file_name").filter(
        (col("line_no") > col("header_no")) & (col("line") != "")
    )
    raw_fields = data_lines.withColumn("record", split_record(col("line"))).select(
        *FILE_ORDER,
        "line",
        (col("has_names") & (array_size("record") == col("width"))).alias(
            "fits_header"
        ),
        *(
            unquote(get("record", col("places")[index])).alias(name)
            for index, name in enumerate(schema.types)
        ),
    )
    checks = [
        col("fits_header"),
        *(
            is_parseable(col(name), type_name)
            for name, type_name in schema.types.items()
        ),
        *(col(name).isNotNull() for name in schema.never_empty),
    ]
    ok = col("ok")
    return raw_fields.withColumn(
        "ok", coalesce(reduce(and_, checks), lit(False))
    ).select(
        *FILE_ORDER,
        ok,
        *(
            when(ok, parse_field(col(name), type_name)).alias(name)
            for name, type_name in schema.types.items()
        ),
        when(~ok, col("line")).alias("raw"),
    )


def ingest_events(lines: DataFrame, target: StoredTable) -> IngestResult:
    """Parse clickstream files once into the ``EVENTS`` and ``QUARANTINE`` tables. A rerun overwrites both."""
    table = when(col("ok"), EVENTS).otherwise(QUARANTINE)
    return _write_parsed_lines(
        parse_lines(lines, EVENT_CSV).withColumn("table", table), target
    )


def ingest_users(lines: DataFrame, target: StoredTable) -> IngestResult:
    """Parse user files once into the ``LABELLED``, ``UNLABELLED`` and ``QUARANTINE`` tables."""
    table = (
        when(~col("ok"), QUARANTINE)
        .when(col(LABEL_COLUMN).isNull(), UNLABELLED)
        .otherwise(LABELLED)
    )
    return _write_parsed_lines(
        parse_lines(lines, USER_CSV).withColumn("table", table), target
    )


def _write_parsed_lines(parsed: DataFrame, target: StoredTable) -> IngestResult:
    return IngestResult(
        target.replace(
            parsed.sortWithinPartitions("table", *FILE_ORDER), partitionBy="table"
        )
    )


def _parse_headers(lines: DataFrame, schema: CsvSchema) -> DataFrame:
    """Return one small row per file: header line number, column count and 0-based field indices (-1 if missing)."""
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"), min_by("line", "line_no").alias("header")
    )
    field_indices = {
        name: (array_position("names", name) - 1).cast("int") for name in schema.types
    }
    has_required = reduce(
        and_,
        (
            index >= 0
            for name, index in field_indices.items()
            if name not in schema.optional
        ),
    )
    return first_lines.withColumn(
        "names", transform(split_record(col("header")), unquote)
    ).select(
        "file_name",
        "header_no",
        array_size("names").alias("width"),
        array(*field_indices.values()).alias("places"),
        has_required.alias("has_names"),
    )
