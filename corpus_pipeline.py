"""Pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of (spark, docs, sf_dir). All stages but the last preserve the input columns,
including any extra ones, and empty input produces empty output. ``run`` materializes each stage's result in
the shared checkpoint directory, so losing an executor only requires rerunning its in-flight tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.bpe.documents import encode_documents
from farelane.llm.bpe.vocabulary import Vocabulary, get_tokenizer_path
from farelane.llm.jaccard.classes import drop_near_duplicates
from farelane.llm.lines import drop_repeated_lines
from farelane.llm.mixing.mix import mix_sources
from farelane.llm.quality import score_quality, train_quality_model
from farelane.llm.queries import (
    BOILERPLATE_DOC_THRESHOLD,
    MIN_QUALITY,
    TOKENIZER,
    rotating_weights,
    round_trip_metrics,
)
from farelane.llm.tables import load_table
from farelane.storage.scratch import release, storing_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop documents that score below 0.3.

    A score of exactly 0.3 is kept. Null text is scored as empty, long text is scored without truncation, and
    duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    model = train_quality_model(docs, load_table(spark, sf_dir, "labels"))
    return _unnest_row(
        score_quality(_nest_row(docs), model).filter(F.col("score") >= MIN_QUALITY)
    )


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    All rows are kept, even if their text ends up empty. Null text becomes empty, long text is processed without
    truncation, and duplicate rows count once toward the threshold.
    """
    cleaned_df = drop_repeated_lines(
        _nest_row(docs), BOILERPLATE_DOC_THRESHOLD, keep_first=False
    )
    return _unnest_row(cleaned_df).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity on 5-word shingles and keep the lowest id in each cluster.

    Documents with no words never match other documents and are kept. Duplicate rows are reduced to one. Long text
    is compared without truncation.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) whole documents to match source weights that cycle through 1, 2, 3.

    Upsampled documents keep their id. A null source is treated as a separate source, and documents with no words
    are dropped. Long text contributes its full word count and is never truncated.
    """
    return mix_sources(docs, rotating_weights).whole_documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the tokens and the decoded text.

    Null text produces no tokens, long text is not truncated, and duplicate rows are preserved.
    """
    encoded_df = encode_documents(
        docs, Vocabulary(get_tokenizer_path(TOKENIZER)), and_decode=True
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", *round_trip_metrics()
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("ngram_jaccard_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage reads the materialized output of the previous one."""
    docs = load_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        docs = storing_result(stage)(spark, docs, sf_dir)
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the input columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unnest_row(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
