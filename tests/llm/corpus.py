"""Helpers for building small test corpora. All prose is synthetic, generated from random syllables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.tables import SCHEMAS
from tests.odd_tables import make_df

SYLLABLES = {
    "en": "th er on an ing ed the wh ly ou".split(),
    "de": "sch en ung ei ch ä ver keit zu pf".split(),
    "fr": "é eau ou le ai que oi ment è ier".split(),
    "ru": "ст но ов ра ен то ый ка ли ж".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "İΣ ß ǅ é é",
    "中文 😀\x00\x1c\xa0x",
    "\t\r\x0b\x0c",
    "12 ... !?",
]
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def random_prose(rng: Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, list(rows), "doc_id bigint, text string")


def make_vectors_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, Sequence[float | None] | None]],
) -> DataFrame:
    return make_df(spark, list(rows), "vec_id bigint, embedding array<double>")


def with_passthrough_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting. Each column's value is its own name."""
    return df.withColumns({name: F.lit(name) for name in (*names, "odd.name")})


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns in ``doc_id`` order, as scalars for a single column or as tuples for several."""
    rows = df.orderBy("doc_id").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def write_corpus(spark: SparkSession, data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the given tables as Parquet under ``data_dir`` and return its path."""
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def query_corpus(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in (
            path
            for name in SCHEMAS
            if (path := Path(data_dir, f"{name}.parquet")).exists()
        ):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).fetchall()
