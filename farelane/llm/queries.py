"""Queries that run each corpus operator on a full table with production settings, as functions of (spark, folder).

Where an operator's output is large, the query returns its size and SHA-256 digest so that runs can be compared.
"""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.bpe.documents import encode_documents
from farelane.llm.bpe.vocabulary import Vocabulary, get_tokenizer_path
from farelane.llm.codes.quantizer import encode_vectors, train_codebooks
from farelane.llm.columns import text_or_empty
from farelane.llm.extraction.main_text import extract_main_text
from farelane.llm.jaccard.classes import similarity_classes
from farelane.llm.language import identify_languages, train_language_model
from farelane.llm.lines import drop_repeated_lines
from farelane.llm.mixing.mix import mix_sources
from farelane.llm.neighbours.index import build_index
from farelane.llm.neighbours.search import search
from farelane.llm.pii.candidates import PII_TYPES
from farelane.llm.pii.redaction import redact_pii
from farelane.llm.quality import score_quality, train_quality_model
from farelane.llm.tables import load_table
from farelane.llm.token_counts import count_tokens, load_token_counter
from farelane.llm.vectors import is_finite_vector, valid_vector_or_null, quantize_vector
from farelane.llm.whitening.embeddings import fit_whitening, identity_error, whiten
from farelane.operators.skew import join_aggregates
from farelane.storage.scratch import materialize, create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MIN_QUALITY = 0.3
BOILERPLATE_DOC_THRESHOLD = 10

# DuckDB reference SQL for three of the queries, used to validate their results on small tables.
BOILERPLATE_LINES_SQL = Path(__file__).with_name("boilerplate_lines.sql").read_text()
CLASSES_WITH_LINKS_SQL = (
    Path(__file__).with_name("near_duplicate_classes.sql").read_text()
)
NEAR_DUPLICATE_CLASSES_SQL = (
    f"SELECT doc_id, n_shingles, component_id FROM ({CLASSES_WITH_LINKS_SQL})"
)
EMBEDDING_CODES_SQL = Path(__file__).with_name("embedding_codes.sql").read_text()


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, without menus, adverts, comments and markup."""
    pages = extract_main_text(load_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = Vocabulary(get_tokenizer_path(TOKENIZER))
    encoded = encode_documents(
        load_table(spark, folder, "documents"), vocabulary, and_decode=True
    )
    return encoded.select("doc_id", *round_trip_metrics())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained with one of five folds held out."""
    documents = load_table(spark, folder, "documents")
    held_out = _assign_fold(5) == 0
    model = train_quality_model(
        documents, load_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from prototypes trained with one of three folds held out."""
    documents = load_table(spark, folder, "documents")
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the spans that are certain by format alone."""
    redacted = redact_pii(load_table(spark, folder, "documents"))
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return redacted.select(
        "doc_id",
        *(
            _count_spans(certain_spans, pii_type).alias(f"n_{pii_type}")
            for pii_type in PII_TYPES
        ),
        F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search the index for the 20 nearest neighbours by inner product of every 20th vector, excluding itself."""
    vectors = load_table(spark, folder, "embeddings")
    return search(build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop all occurrences of lines found in ten or more documents, and return per-document counts and a digest."""
    cleaned = drop_repeated_lines(
        load_table(spark, folder, "documents"),
        BOILERPLATE_DOC_THRESHOLD,
        keep_first=False,
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs at 85% Jaccard similarity over 4-word shingles."""
    return similarity_classes(
        load_table(spark, folder, "documents"), shingle_words=4, percent=85
    )


def source_mix_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words used from each document in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return mix_sources(load_table(spark, folder, "documents"), rotating_weights).usage()


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten the finite vectors along the top 32 principal components, returning one row per vector and component.

    Vectors are first quantized in steps of 1/64 and offset by one million steps. ``n`` is the number of fitted
    vectors. ``deviation`` is the exact squared distance from their mean in units of 1/n, or null on 64-bit overflow.
    Zero-variance directions produce no rows. Vectors that have a mismatched length or overflow during quantization
    are excluded from the fit; their rows have a null ``deviation`` and ``whitened``.
    """
    vectors = _load_finite_embeddings(spark, folder).withColumn(
        "embedding", quantize_vector("embedding", 64, 1_000_000)
    )
    model = fit_whitening(vectors, components=32)
    deviation = _scaled_squared_deviation(
        vectors, valid_vector_or_null("embedding", model.width), model.moments.count
    )
    whitened_df = materialize(
        whiten(vectors, model).select(
            "vec_id", deviation.alias("deviation"), "whitened"
        )
    )
    variance_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened_df.select(
        "*", F.posexplode(variance_ratios).alias("place", "explained")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.moments.count).cast("bigint").alias("n"),
        "deviation",
        F.get("whitened", "place").alias("whitened"),
        "explained",
        F.lit(identity_error(whitened_df, model)).alias("identity_error"),
    )


def document_token_counts(
    spark: SparkSession, folder: str, cache: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over 512 tokens. ``cache`` defaults to a new folder."""
    n_bytes = F.octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes")
    documents = load_table(spark, folder, "documents").select("doc_id", "text", n_bytes)
    counter = load_token_counter(get_tokenizer_path(COUNTING_TOKENIZER))
    counts = count_tokens(
        documents, counter, cache or create_scratch_folder(spark, "token-counts")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Product-quantize the finite vectors (16 subspaces, 64 centroids each), with per-vector and per-label errors.

    Null labels form one group. ``label_error`` is null if any error in the group is null or the sum overflows 64 bits.
    """
    vectors = _load_finite_embeddings(spark, folder)
    codebooks = train_codebooks(vectors, parts=16, entries=64, rounds=2, scale=256)
    # Wrap the label in a struct to make the join key null-safe.
    label = F.struct("label").alias("label")
    encoded = materialize(
        encode_vectors(vectors, codebooks).select("vec_id", label, "code", "error")
    )
    label_error = F.when(F.count("error") == F.count("*"), F.try_sum("error")).alias(
        "label_error"
    )
    return join_aggregates(
        encoded, encoded.groupBy("label").agg(label_error), ["label"]
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def rotating_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [1 + index % 3 for index in range(len(sources))]


def round_trip_metrics() -> list[Column]:
    """Return the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for encoded and decoded documents."""
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _assign_fold(n_folds: int) -> Column:
    """Hash ``doc_id`` to a fold. A null id has no fold, so it is excluded from training and ``held_out`` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _load_finite_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "embeddings").filter(is_finite_vector("embedding"))


def _scaled_squared_deviation(vectors: DataFrame, vector: Column, count: int) -> Column:
    """Return the squared L2 norm of ``count * vector`` minus the element-wise sum of all vectors."""
    exploded = vectors.select(F.posexplode(vector).alias("dimension", "value"))
    sums = (
        exploded.groupBy("dimension")
        .agg(F.sum(F.col("value").cast("decimal(38, 0)")).try_cast("bigint"))
        .collect()
    )
    totals = F.lit([total for _, total in sorted(sums)]).cast("array<bigint>")
    diffs = F.zip_with(
        vector,
        totals,
        lambda value, total: F.try_subtract(F.try_multiply(value, F.lit(count)), total),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("bigint"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def _count_spans(spans: Column, pii_type: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == pii_type)).cast("bigint")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
