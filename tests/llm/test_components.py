"""Components of link tables."""

import random

import pytest

from bibliospark.llm import components as links_module
from bibliospark.llm.components import components


@pytest.mark.parametrize("few", [0, 1_000])
def test_components_with_and_without_shuffles(spark, monkeypatch, few):
    monkeypatch.setattr(links_module, "FEW_LINKS", few)
    rng = random.Random(3)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(200 + i, 201 + i) for i in range(20)]
    least = {n: n for a, b in links if a != b for n in (a, b)}
    for _ in range(len(least)):
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(found) == len(least) and {r["node"]: r["component"] for r in found} == least
