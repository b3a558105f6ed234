"""Raw line feeds and the parsers that turn them into typed tables.

The feeds arrive as text lines. Each line is kept with its identity: a
``line_id`` that never repeats, the delivered ``file_name``, its 1-based
``line_no`` and, for live feeds, the delivery time ``arrived_at``. Every job
starts from such a line table, so a bad line can always be traced back to its
file.

Schemas are declared, never inferred: inference costs a pass over the data and
can change type when the data changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.functions import csv as csvf

SALE_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, arrived_at timestamp, value string"
LABEL_LINE_SCHEMA = SALE_LINE_SCHEMA
ARCHIVE_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, value string"

# Positions (0-based) of the sale fields the jobs read.
SALE_FIELDS: tuple[tuple[str, int], ...] = (
    ("invoice", 0),
    ("sale_date", 1),
    ("city", 5),
    ("location", 7),
    ("category_name", 11),
    ("sale_amount", 22),
)
# A full sale line has at least this many fields (the amount is field 22).
FULL_SALE_FIELDS = 23
# The category name is field 11.
CATEGORY_FIELDS = 12

# Row groups of stored line tables: one task parses one of them.
ROW_GROUP_BYTES = 16 << 20

HEADER_PREFIX = "Invoice"
HEADER_NAME = "Invoice/Item Number"


def read_line_table(spark: SparkSession, path: str, schema: str = SALE_LINE_SCHEMA) -> DataFrame:
    """Load a stored line table (Parquet) with a declared schema.

    A row group is parsed by one task, so tables should be written with small
    ones, as :func:`store_text_lines` does.
    """
    return spark.read.schema(schema).parquet(path)


def materialize(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` computed once per row from an expensive ``expr``.

    The optimizer copies a projected expression into every filter it pushes
    below the projection, so a line split read by several predicates would
    be evaluated once per reference. Producing the value from a generator
    (the single element of a one-element array) keeps later filters above
    it, and the expression runs exactly once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Load delivered text files as a line table.

    ``file_name`` is the file's path and ``arrived_at`` its modification time.
    Text files carry no line numbers, so ``line_no`` is NULL; ``line_id`` never
    repeats within one reading. Store the lines to keep their ids.
    """
    raw = spark.read.text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value"),
    )


def store_text_lines(spark: SparkSession, path: str | list[str], table_path: str) -> None:
    """Store delivered text files as a line table whose row groups spread over many tasks."""
    read_text_lines(spark, path).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(table_path)


def read_sales_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed sale table straight from delivered comma-separated text files."""
    return read_sales(read_text_lines(spark, path))


def read_label_files(spark: SparkSession, path: str) -> DataFrame:
    """Invoice labels straight from delivered tab-separated text files."""
    return read_labels(read_text_lines(spark, path))


def read_enriched_files(spark: SparkSession, path: str) -> DataFrame:
    """The joined-line archive straight from its tab-separated text files."""
    return read_enriched(read_text_lines(spark, path).drop("arrived_at"))


def is_header_by_prefix(value: Column, prefix: str = HEADER_PREFIX) -> Column:
    return value.startswith(prefix)


def is_header_by_name(value: Column, name: str = HEADER_NAME) -> Column:
    return csvf.text_before_first_comma(value) == name


def with_sale_fields(lines: DataFrame, fields=SALE_FIELDS) -> DataFrame:
    """Add ``n_fields`` and the named quote-aware fields to a line table.

    A field the line does not have is the empty string, so a short row is told
    from a row with empty fields only by ``n_fields``. The split runs once
    per line (see :func:`materialize`).
    """
    split = materialize(lines, "_fields", csvf.raw_fields(F.col("value")))
    return split.select(
        *[F.col(c) for c in lines.columns],
        F.size("_fields").cast("int").alias("n_fields"),
        *[csvf.field_or_empty(F.col("_fields"), i).alias(name) for name, i in fields],
    )


def with_blind_fields(lines: DataFrame, fields=SALE_FIELDS) -> DataFrame:
    """Like :func:`with_sale_fields`, but splitting at every comma, quotes kept."""
    split = materialize(lines, "_pieces", csvf.blind_pieces(F.col("value")))
    return split.select(
        *[F.col(c) for c in lines.columns],
        F.size("_pieces").cast("int").alias("n_fields"),
        *[F.coalesce(F.get(F.col("_pieces"), F.lit(i)), F.lit("")).alias(name) for name, i in fields],
    )


def sale_lines(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Non-header sale lines (header dropped by prefix), parsed quote-aware."""
    return with_sale_fields(lines.where(~is_header_by_prefix(F.col("value"), prefix)))


def read_sales(lines: DataFrame) -> DataFrame:
    """Typed sale table: the six used fields plus the line's field count.

    Every line not starting with ``Invoice`` gives one row, blank lines
    included.
    """
    return sale_lines(lines).select(
        "line_id", *[name for name, _ in SALE_FIELDS], "n_fields"
    )


def read_sales_unquoted(lines: DataFrame, name: str = HEADER_NAME) -> DataFrame:
    """Sale table split at every comma, header dropped by its first field.

    A quoted comma shifts the later fields. Counts made this way match those
    of readers that ignore quoting, which makes their differences traceable.
    """
    kept = lines.where(~is_header_by_name(F.col("value"), name))
    return with_blind_fields(kept).select(
        "line_id", *[n for n, _ in SALE_FIELDS], "n_fields"
    )


def label_lines(lines: DataFrame) -> DataFrame:
    """Label feed lines that hold a tab: ``invoice`` = field 0, ``label`` = field 1.

    Values are kept as they are; lines without a tab carry no label.
    """
    parts = F.split(F.col("value"), "\t", -1)
    return lines.where(F.col("value").contains("\t")).select(
        *lines.columns,
        F.get(parts, F.lit(0)).alias("invoice"),
        F.get(parts, F.lit(1)).alias("label"),
    )


def read_labels(lines: DataFrame) -> DataFrame:
    """One row per label feed line; ``label`` is NULL when the line has no tab."""
    parts = F.split(F.col("value"), "\t", -1)
    return lines.select(
        "line_id",
        "arrived_at",
        F.get(parts, F.lit(0)).alias("invoice"),
        F.get(parts, F.lit(1)).alias("label"),
    )


ENRICHED_FIELDS = ("invoice", "month", "city", "sale_amount", "location", "label")


def archive_fields(value: Column) -> Column:
    """Fields of a joined line; the empty one after its closing tab is dropped."""
    parts = F.split(value, "\t", -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def read_enriched(lines: DataFrame) -> DataFrame:
    """Archive of older joined lines split into named columns.

    One trailing empty field (the line ends in a tab) is dropped and
    ``n_fields`` counts the rest, so label-only and doubled lines stay visible.
    """
    staged = lines.withColumn("_parts", archive_fields(F.col("value")))
    return staged.select(
        "line_id",
        *[F.get(F.col("_parts"), F.lit(i)).alias(name) for i, name in enumerate(ENRICHED_FIELDS)],
        F.size("_parts").cast("int").alias("n_fields"),
    )


SALE_IN_ARCHIVE = ("month", "city", "sale_amount", "location")


def read_archived_sales(lines: DataFrame) -> DataFrame:
    """Every single sale of the archive, also where one line holds several.

    After the invoice come its sales of four fields each, the fourth a point text,
    and then its labels. All sales of a line carry all its labels, in order. Lines
    without a sale give no row.
    """
    split = materialize(lines, "_parts", archive_fields(F.col("value")))
    locations = F.filter("_parts", lambda _, at: (at > 0) & (at % 4 == 0))
    first_other = F.array_position(F.transform(locations, lambda text: text.startswith("POINT")), False)
    counted = materialize(split, "_n", F.when(first_other == 0, F.size(locations)).otherwise(first_other - 1).cast("int")).where("_n > 0")

    def sale(number: Column) -> Column:
        fields = [F.get("_parts", (number - 1) * 4 + at).alias(name) for at, name in enumerate(SALE_IN_ARCHIVE, 1)]
        return F.struct(number.alias("sale_no"), *fields)

    gathered = counted.select(
        "line_id",
        F.get("_parts", F.lit(0)).alias("invoice"),
        F.slice("_parts", F.col("_n") * 4 + 2, F.size("_parts")).alias("labels"),
        F.transform(F.sequence(F.lit(1), F.col("_n")), sale).alias("_sales"),
    )
    return gathered.select("line_id", "invoice", "labels", F.explode("_sales").alias("_sale")).select(
        "line_id", "_sale.sale_no", "invoice", *[f"_sale.{name}" for name in SALE_IN_ARCHIVE], "labels"
    )
