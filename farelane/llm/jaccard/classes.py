"""Cluster documents into connected components by Jaccard similarity and remove near duplicates."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.columns import WORD_PATTERN, unique_column_name, text_or_empty
from farelane.llm.jaccard.components import join_spread, find_connected_components
from farelane.llm.jaccard.forms import split_by_template
from farelane.llm.jaccard.groups import build_groups, find_links
from farelane.llm.jaccard.sets import build_shingle_sets
from farelane.llm.jaccard.stars import find_star_clusters
from farelane.operators.skew import join_materialized
from farelane.storage.scratch import materialize, materialize_all, storing_result

# Per-row overhead added to the text size, so that blocks of very short texts also stay small.
_ROW_BYTES = 100
# A family that is still skewed after this many splits falls back to pairwise group comparison.
_MAX_SPLITS = 5


@storing_result
def similarity_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with A-Z lowercased. A shorter
    document has one shingle containing all its words. Two documents are linked if their Jaccard similarity is
    at least ``percent`` percent. There are no false negatives; shingles are compared by 64-bit hash.
    ``component_id`` is the minimum id in the connected component. ``count_links`` adds ``n_links``, the number
    of directly linked rows. This requires a blockwise all-pairs comparison of near duplicates, which is
    quadratic in their number; exact duplicates add no cost.

    Null texts and texts without words have no links. Duplicate rows are linked to each other and all are
    retained; a shared id alone does not create a link. ``component_id`` is null only if every id in the
    component is null. Long texts are not truncated. Other columns are ignored, and empty input gives empty output.
    """
    rows, texts = _classify_texts(documents, shingle_words, percent, count_links)
    has_words = F.col("n_shingles") > 0
    classes = join_spread(rows, texts, "digest").select(
        "doc_id",
        "n_shingles",
        F.when(has_words, F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
    )
    return classes if count_links else classes.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the lowest id in each of the ``similarity_classes``, preserving all columns.

    Documents without words are all retained, but rows with the same id and text are always deduplicated.
    """
    key_col = unique_column_name(documents, "key")
    flag_col = unique_column_name(documents, "is_leader")
    representatives = _select_representatives(documents, shingle_words, percent).select(
        F.struct("*").alias(key_col), F.lit(True).alias(flag_col)
    )
    keyed = documents.withColumn(
        key_col,
        F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), _text_digest()),
    )
    flagged = keyed.dropDuplicates([key_col]).join(representatives, key_col, "left")
    return flagged.filter(
        F.col(flag_col) | ~text_or_empty("text").rlike(WORD_PATTERN)
    ).drop(key_col, flag_col)


@storing_result
def _select_representatives(
    documents: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    _, texts = _classify_texts(documents, shingle_words, percent, count_links=False)
    return texts.filter("is_leader").select(F.col("first_id").alias("doc_id"), "digest")


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty("text"))).alias("digest")


def _classify_texts(
    documents: DataFrame, shingle_words: int, percent: int, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``digest``, and each distinct text's component and statistics."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and percent must be above 0 and at most 100"
        )
    corpus = documents.select(
        F.col("doc_id").cast("bigint"),
        _text_digest(),
        text_or_empty("text").alias("text"),
    )
    rows = materialize(
        corpus.select(
            "doc_id", "digest", (F.octet_length("text") + _ROW_BYTES).alias("bytes")
        )
    )
    (total_bytes,) = rows.agg(F.zeroifnull(F.sum("bytes"))).first()
    shingle_sets = materialize(
        build_shingle_sets(corpus, total_bytes, shingle_words, percent)
    )
    candidates = shingle_sets.filter(F.isnotnull("family")).drop("digest", "first_id")
    links = materialize_all(
        documents.sparkSession, _find_text_links(candidates, percent, count_links)
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    sort_keys = shingle_sets.select(
        "node",
        F.struct(F.isnull("first_id").alias("no_id"), "first_id", "digest").alias(
            "claim"
        ),
    )
    linked = materialize(
        find_connected_components(links).join(degrees, "node").join(sort_keys, "node")
    )
    representatives = materialize(
        linked.groupBy("component").agg(F.min("claim").alias("leader"))
    )
    texts = shingle_sets.join(
        join_spread(linked, representatives, "component"), "node", "left"
    ).select(
        "digest",
        "first_id",
        "n_shingles",
        F.coalesce("leader.first_id", "first_id").alias("component_id"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        F.equal_null("claim", "leader").alias("is_leader"),
    )
    return rows, texts


def _find_text_links(
    texts: DataFrame, percent: int, count_links: bool
) -> Iterator[DataFrame]:
    """Yield links in the ``find_links`` schema. Without ``count_links``, some may be omitted or duplicated."""
    texts = members = texts.withColumns(
        {"scope": F.lit(0).cast("bigint"), "side": F.lit(None).cast("bigint")}
    )
    if count_links:
        yield find_links(materialize(build_groups(members)), percent)
        return
    for splits_left in range(_MAX_SPLITS, -1, -1):
        if (star_clusters := find_star_clusters(members, percent)) is not None:
            yield star_clusters.select(
                "node",
                F.col("side").alias("root"),
                F.lit(None).cast("bigint").alias("links"),
            )
            members = _assign_sides(members, star_clusters, ["node"])
        groups = materialize(build_groups(members))
        if (
            not splits_left
            or (template_matches := split_by_template(members, groups, percent)) is None
        ):
            yield find_links(groups, percent)
            return

        # Texts that match a template are compared with all other texts here, and with each other in their new families.
        split_families = materialize(template_matches.select("family").distinct())
        regrouped = build_groups(
            _assign_sides(
                join_materialized(members, split_families, ["family"]),
                template_matches,
                ["family", "node"],
            )
        )
        unchanged = join_materialized(groups, split_families, ["family"], "left_anti")
        yield find_links(materialize(regrouped).unionByName(unchanged), percent)
        new_families = template_matches.select(
            "node", F.explode("families").alias("family")
        )
        members = materialize(
            texts.drop("family")
            .join(new_families, "node")
            .withColumn("scope", F.col("family"))
        )


def _assign_sides(members: DataFrame, sides: DataFrame, keys: list[str]) -> DataFrame:
    with_new_side = members.join(
        sides.select(*keys, F.col("side").alias("new_side")), keys, "left"
    )
    return with_new_side.withColumn("side", F.coalesce("side", "new_side")).drop(
        "new_side"
    )
