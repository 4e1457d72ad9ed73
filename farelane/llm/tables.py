"""Schemas and a loader for the corpus tables, which are stored in one folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
}


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and cast it to its schema, dropping any extra columns."""
    raw_df = spark.read.parquet(f"{folder}/{name}.parquet")
    return raw_df.select(
        *(
            raw_df[field.name].cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[name])
        )
    )
