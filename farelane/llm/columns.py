"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whitespace characters that separate words and are stripped from lines.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Return the text with nulls replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: struct_df[temp_col][field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def document_key(*content_cols: Column | str) -> Column:
    """Build a non-null join key from ``doc_id`` and a content hash, distinguishing documents that share an id."""
    # Cast to the type the key has when read back from a table. Joining on mismatched types would cost an extra shuffle.
    return F.struct("doc_id", F.xxhash64(*content_cols)).cast(
        "struct<doc_id: bigint, content: bigint>"
    )


def hash_to_unit_interval(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)
