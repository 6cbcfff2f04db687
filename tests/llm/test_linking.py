"""Tests for duplicate clustering, using handcrafted keys and tokens to cover every code path."""

import numpy as np
import pytest

from tests.support import assert_same_rows, make_df
from viewledger.llm import linking
from viewledger.llm.near_duplicates import BagSimilarity
from viewledger.session import ship_library


@pytest.mark.usefixtures("as_if_large")
def test_links_pairs_across_blocks_of_single_skewed_bucket(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_TOKENS", 300)
    ship_library(spark)
    start_token_by_id = {
        row_id: 100 * (row_id % 12 + 1) for row_id in range(1, 25)
    } | dict.fromkeys(range(25, 40), 5000)
    rows = [
        (row_id, 20, [7], [-row_id, *range(start, start + 19)])
        for row_id, start in start_token_by_id.items()
    ]
    dissimilar_row = (0, 20, [7], list(range(20)))
    other_bucket_row = (99, 20, [8], rows[0][3])
    contents_df = make_df(
        spark,
        [dissimilar_row, other_bucket_row, *rows],
        "id long, size long, keys array<long>, tokens array<long>",
    )

    clusters_df = linking.link_contents(
        contents_df, lambda candidates: candidates, BagSimilarity()
    )
    expected = [(row_id, row_id - 12) for row_id in range(13, 25)] + [
        (row_id, 25) for row_id in range(26, 40)
    ]
    assert_same_rows(clusters_df, expected)


@pytest.mark.parametrize(
    "bags_of", [linking.IndexedBagOverlaps, linking.DenseBagOverlaps]
)
def test_overlaps_equal_multiset_intersection_size(bags_of):
    rng = np.random.default_rng(1)
    sequences = [rng.integers(12, size=size) for size in (1, 3, 8, 8, 40, 40)]
    counts = np.array([np.bincount(sequence, minlength=12) for sequence in sequences])
    bags = bags_of(sequences)
    for i, bag_counts in enumerate(counts):
        assert (
            bags.overlaps(i).tolist()
            == np.minimum(bag_counts, counts).sum(axis=1).tolist()
        )
