"""Tests for saving and loading the nearest-neighbour index."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from farelane.llm.neighbours.effort import SearchParams
from farelane.llm.neighbours.index import build_index
from farelane.llm.neighbours.search import search
from farelane.llm.neighbours.store import load_index, save_index
from farelane.storage.scratch import scratch_scope
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import make_vectors_df


def test_two_tier_index_round_trips_after_scratch_cleanup(spark, tmp_path):
    rng = np.random.default_rng(9)
    index_dir = str(tmp_path)
    search_params = SearchParams(5, 0.5)
    vectors_df = make_vectors_df(
        spark,
        [
            (vec_id, rng.normal(size=100 if vec_id < 9 else 6).tolist())
            for vec_id in range(300)
        ],
    )
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    with scratch_scope():
        index = build_index(vectors_df)
        save_index(spark, index, index_dir)
        expected = collect_rows(search(index, queries_df, 5, effort=search_params))
    loaded = load_index(spark, index_dir)
    assert [tier.width for tier in loaded] == [6, 100] and len(expected) == 43 * 5
    assert_same_rows(search(loaded, queries_df, 5, effort=search_params), expected)


def test_saves_empty_index_and_rejects_overwrite(spark, tmp_path):
    save_index(spark, [], str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        save_index(spark, [], str(tmp_path))
    assert load_index(spark, str(tmp_path)) == []


def test_partially_saved_index_cannot_be_loaded(spark, tmp_path):
    (tier,) = build_index(make_vectors_df(spark, [(0, [1.0]), (1, [2.0])]))
    failing_tier = tier._replace(
        files=tier.files.filter("assert_true(file < 0, 'stopped') IS NULL")
    )
    with pytest.raises(Exception, match="stopped"):
        save_index(spark, [tier, failing_tier], str(tmp_path))
    with pytest.raises(AnalysisException, match="pivots"):
        load_index(spark, str(tmp_path))
