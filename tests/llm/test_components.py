"""Tests for connected components."""

import random
from itertools import pairwise

from tallyforge.llm.components import connected_components
from tallyforge.sources.local import create_local_df
from tests.support import collect_sorted_rows


def test_long_paths_and_hubs_map_to_min_node_id(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((900, leaf) for leaf in range(200, 260)),
        (7, 7),
        (500, 500),
    ]
    actual = collect_sorted_rows(
        connected_components(create_local_df(spark, edges * 2, "a long, b long"))
    )
    assert actual == [(i, 0) for i in range(1, 100)] + [
        (i, 200) for i in [*range(201, 260), 900]
    ]
