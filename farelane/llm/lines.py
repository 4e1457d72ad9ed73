"""Cross-document line deduplication for boilerplate such as menus and licence notices. Uses no Python UDFs.

Only 128-bit line hashes are sorted. They are range partitioned by hash and document, which avoids skew
when a line appears in every document, and then sorted by position. The first occurrence in each document
is streamed from the sort and counted. The result is joined back to each document as a run-length encoded
bitmap of the lines to keep, so text is only shuffled when the bitmaps are applied.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.columns import (
    WHITESPACE_CHARS,
    document_key,
    unique_column_name,
    text_or_empty,
)
from farelane.operators.skew import join_materialized
from farelane.storage.scratch import materialize, materialize_and_release

_HASH_COLUMNS = ["high", "low"]
_DOCUMENT_KEY_COLUMNS = ["doc_id", "content"]


def build_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_chars: int = 1,
) -> DataFrame:
    """Return each document's keep bitmap: ``doc_id``, ``content``, ``n_lines``, ``n_dropped`` and ``keep_runs``.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines are dropped if their key
    has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents. ``keep_first``
    retains the first occurrence in the document with the lowest id. ``keep_runs`` lists the runs of kept
    lines as ``start`` (zero-based) and ``length``, and ``content`` is a hash of the text they apply to.

    A null or empty text counts as one empty line. Rows with the same id and text count as one document. A
    null id is valid and sorts first. Other columns are ignored, and empty input gives empty output.
    """
    lines = materialize(_hash_lines(documents, min_chars))
    eligible_lines = lines.filter(F.isnotnull("high"))
    frequent_keys = materialize(
        _find_frequent_keys(eligible_lines, min_documents, keep_first)
    )
    dropped_lines = join_materialized(eligible_lines, frequent_keys, _HASH_COLUMNS)
    if keep_first:
        dropped_lines = dropped_lines.filter(
            F.struct(*_DOCUMENT_KEY_COLUMNS, "position") != F.col("first")
        )

    # A sentinel after the last line closes the final run and gives documents with no dropped lines a row.
    sentinels = lines.filter(F.col("position") == 0).select(
        *_DOCUMENT_KEY_COLUMNS, F.col("n_lines").alias("position")
    )
    boundaries = sentinels.unionByName(dropped_lines.select(*sentinels.columns))
    per_document = boundaries.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("position")).alias("marks")
    )
    bitmaps = per_document.select(
        *_DOCUMENT_KEY_COLUMNS,
        F.element_at("marks", -1).cast("bigint").alias("n_lines"),
        (F.size("marks") - 1).cast("bigint").alias("n_dropped"),
        _build_keep_runs(F.col("marks")).alias("keep_runs"),
    )
    return materialize_and_release(bitmaps, lines, frequent_keys)


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Reduce each row's ``text`` to its kept lines, and add or replace ``n_lines`` and ``n_dropped``.

    ``bitmaps`` must come from ``build_keep_bitmaps`` on the same documents. A null text becomes an empty string.
    """
    key_col, bitmap_col, lines_col = (
        unique_column_name(documents, prefix) for prefix in ("key", "verdict", "lines")
    )
    keyed_bitmaps = bitmaps.select(
        F.struct(*_DOCUMENT_KEY_COLUMNS).alias(key_col),
        F.struct("n_lines", "n_dropped", "keep_runs").alias(bitmap_col),
    )
    keyed_documents = documents.withColumn("text", text_or_empty("text")).withColumn(
        key_col, document_key("text")
    )
    # A shuffle hash join builds on the small bitmaps and streams the texts, which avoids sorting them.
    joined_df = keyed_documents.join(
        keyed_bitmaps.hint("shuffle_hash"), key_col
    ).withColumn(lines_col, F.split("text", "\n"))
    runs = F.transform(
        F.col(bitmap_col)["keep_runs"],
        lambda run: F.slice(lines_col, run["start"] + 1, run["length"]),
    )
    # Referencing the lines column twice stops the optimizer from inlining the split into the per-run lambda.
    kept_text = F.when(
        F.col(bitmap_col)["n_dropped"] == F.size(lines_col), ""
    ).otherwise(F.array_join(F.flatten(runs), "\n"))
    output_columns = {
        "text": kept_text,
        "n_lines": F.col(bitmap_col)["n_lines"],
        "n_dropped": F.col(bitmap_col)["n_dropped"],
    }
    return joined_df.withColumns(output_columns).drop(key_col, bitmap_col, lines_col)


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_chars: int = 1,
) -> DataFrame:
    """Run ``build_keep_bitmaps`` followed by ``apply_bitmaps``. This scans the documents twice."""
    return apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_documents, keep_first, min_chars)
    )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    texts = documents.select("doc_id", text_or_empty("text").alias("text"))
    split_df = texts.select(
        document_key("text").alias("key"), F.split("text", "\n").alias("lines")
    )
    counted_df = split_df.select("key.*", F.size("lines").alias("n_lines"), "lines")
    lines = counted_df.select(
        *_DOCUMENT_KEY_COLUMNS,
        "n_lines",
        F.posexplode("lines").alias("position", "line"),
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE_CHARS)))

    # On ASCII text, lower() is equivalent to translate() and many times faster.
    is_ascii = F.length("line") == F.octet_length("line")
    ascii_lowered = F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    lines = lines.withColumn(
        "line", F.when(is_ascii, F.lower("line")).otherwise(ascii_lowered)
    )
    is_eligible = F.length("line") >= min_chars
    hashes = {
        name: F.when(is_eligible, F.xxhash64(F.lit(seed), "line"))
        for seed, name in enumerate(_HASH_COLUMNS)
    }
    return lines.withColumns(hashes).drop("line")


def _find_frequent_keys(
    lines: DataFrame, min_documents: int, include_first: bool
) -> DataFrame:
    window = Window.partitionBy(*_HASH_COLUMNS, *_DOCUMENT_KEY_COLUMNS).orderBy(
        "position"
    )
    partitioned_df = lines.drop("n_lines").repartitionByRange(
        *_HASH_COLUMNS, *_DOCUMENT_KEY_COLUMNS
    )
    first_occurrences = partitioned_df.withColumn(
        "rank", F.row_number().over(window)
    ).filter(F.col("rank") == 1)
    extra_aggs = (
        [F.min(F.struct(*_DOCUMENT_KEY_COLUMNS, "position")).alias("first")]
        if include_first
        else []
    )
    document_counts = first_occurrences.groupBy(*_HASH_COLUMNS).agg(
        F.count("*").alias("documents"), *extra_aggs
    )
    return document_counts.filter(F.col("documents") >= min_documents).drop("documents")


def _build_keep_runs(boundaries: Column) -> Column:
    previous = F.slice(F.concat(F.array(F.lit(-1)), boundaries), 1, F.size(boundaries))
    runs = F.zip_with(
        previous,
        boundaries,
        lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
