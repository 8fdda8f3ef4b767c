"""Connected components against hand-made graphs."""

from __future__ import annotations

import pytest

from kalam.llm.components import components


@pytest.mark.parametrize("links, expected", [
    ([], {}),
    ([(5, 5)], {}),
    ([(1, 2), (2, 1), (1, 2)], {1: 1, 2: 1}),
    ([(i, i + 1) for i in range(9)] + [(20, 30), (30, 25)], {**{i: 0 for i in range(10)}, 20: 20, 25: 20, 30: 20}),
])
def test_component_is_the_smallest_node(spark, links, expected):
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len(expected) and {r.node: r.component for r in rows} == expected
