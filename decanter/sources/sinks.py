"""Writers for job outputs.

Results are exchanged as tab-separated text with no header and no quoting,
the layout downstream tools of the sales feed expect. Typed tables are written
as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tsv_line(df: DataFrame, *, trailing_tab: bool = False, leave_out_missing: bool = False) -> Column:
    """One tab-separated text line per row; NULL prints as ``null`` or is left out."""
    parts = [F.col(c).cast("string") if leave_out_missing else F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    if trailing_tab:
        parts.append(F.lit(""))
    return F.concat_ws("\t", *parts)


def write_tsv(
    df: DataFrame,
    path: str,
    *,
    trailing_tab: bool = False,
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as tab-separated lines.

    Missing values print as ``null``, empty strings stay empty and spaces are
    kept. With ``trailing_tab`` every line ends in a tab, as joined sale lines
    do. ``single_file`` sends the whole output through one task, so use it only
    for small results such as counts and summaries; the row order of a sorted
    ``df`` is then kept in the file.
    """
    out = df.select(tsv_line(df, trailing_tab=trailing_tab).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def write_joined_lines(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write joined sale lines in the layout of the archive.

    Missing fields are left out and every line ends in a tab: a sale without a
    label has five fields, and a label without a sale only its invoice and label.
    """
    df.select(tsv_line(df, trailing_tab=True, leave_out_missing=True).alias("value")).write.mode(mode).text(path)


# Characters that would end a field or a line, and how they are written.
ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def escaped(text: Column) -> Column:
    """Text that can stand in a tab-separated line: tabs, line ends and backslashes are written as ``\\t`` and so on."""
    written = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for character, escape in ESCAPES:
        written = F.replace(written, F.lit(character), F.lit(escape))
    return written


def unescaped(written: Column) -> Column:
    """The text that :func:`escaped` was given."""

    def restored(piece: Column) -> Column:
        for character, escape in ESCAPES:
            piece = F.replace(piece, F.lit(escape), F.lit(character))
        return piece

    # Between doubled backslashes, every backslash starts an escape.
    pieces = F.transform(F.split(written, r"\\\\", -1), restored)
    return F.when(written.contains("\\"), F.array_join(pieces, "\\")).otherwise(written)


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists", partition_by=None) -> None:
    """Write a typed table as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
