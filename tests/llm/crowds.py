"""Helpers to check the similarity join against brute force on large near-duplicate clusters, and to measure its cost."""

import numpy as np

from farelane.llm.jaccard import classes, groups
from farelane.llm.jaccard.classes import similarity_classes
from tests.llm.corpus import collect_by_doc_id, make_texts_df


def brute_force_components(texts):
    shingle_ids = {}
    doc_shingles = [
        zip(*(words[start:] for start in range(4))) for words in map(str.split, texts)
    ]
    doc_shingle_ids = [
        [shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles]
        for shingles in doc_shingles
    ]
    incidence = np.zeros((len(texts), len(shingle_ids)), np.float32)
    for row, ids in zip(incidence, doc_shingle_ids):
        row[ids] = 1
    overlaps = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    a, b = np.nonzero(100 * overlaps >= 85 * (sizes[:, None] + sizes - overlaps))
    component_ids = np.arange(len(texts))
    while (component_ids[a] != component_ids[b]).any():
        np.minimum.at(component_ids, a, component_ids[b])
    return component_ids.tolist()


def compute_components(spark, texts):
    return collect_by_doc_id(
        similarity_classes(make_texts_df(spark, texts), shingle_words=4, percent=85),
        "component_id",
    )


def track_group_expansions(monkeypatch):
    """Patch ``find_links`` to record, per split level, the count of candidate group pairs plus self-joined groups."""

    def find_links_spy(groups_df, percent):
        counts.append(
            groups.candidate_pairs(groups_df, percent).count()
            + groups_df.filter("side IS NULL").count()
        )
        return groups.find_links(groups_df, percent)

    counts = []
    monkeypatch.setattr(classes, "find_links", find_links_spy)
    return counts
