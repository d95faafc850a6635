import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.llm import source_mixture
from storelens.llm.source_mixture import mix_sources, route_words, source_targets


def test_targets_share_all_words_and_stop_at_three_times_a_source():
    assert source_targets({"a": 100, "b": 100, "c": 600}, 800, (5, 2, 1), 3) == {"a": 300.0, "b": 300.0, "c": 200.0}
    assert source_targets({None: 40, "b": 40}, 80, (3, 1), 3) == {"b": 60.0, None: 20.0}
    assert source_targets({"a": 0}, 0, (5, 2, 1), 3) == {"a": 0.0}


@pytest.mark.parametrize("seed", range(12))
def test_flow_is_the_cheapest_of_all_that_fill_most(seed):
    """Against every possible way to give words: most words routed, then fewest late copies."""
    draw = random.Random(seed)
    every = [s for n in (1, 2, 3) for s in itertools.combinations("abc", n)]
    patterns = [(sources, draw.randrange(4)) for sources in draw.sample(every, 3)]
    quotas = {source: draw.randrange(6) for source in "abc"}

    def fits(given):
        """By Hall's condition: every set of patterns finds room in the quotas of its sources."""
        for chosen in itertools.product([0, 1], repeat=len(patterns)):
            sources = {s for on, (names, _) in zip(chosen, patterns) if on for s in names}
            if sum(g for on, g in zip(chosen, given) if on) > sum(quotas[s] for s in sources):
                return False
        return True

    def cost(given):
        late = [max(0, g - copy * words) for g, (_, words) in zip(given, patterns) for copy in (1, 2)]
        return -sum(given), sum(late)

    possible = [g for g in itertools.product(*[range(3 * words + 1) for _, words in patterns]) if fits(g)]
    routed = route_words(patterns, quotas, 3)
    assert fits(routed)
    assert cost(routed) == min(map(cost, possible))


def mixed(spark, rows, sources, **options):
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, source string, slice int")
    return mix_sources(docs.repartition(3), sources, **options)


def test_sources_get_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mixture, "SLICE", 50)
    draw = random.Random(1)
    rows = [(1, None, "a"), (2, "", None), (2, "", None), (None, "x \t y\x0bz", "b")]
    rows += [(i, "word " * draw.randrange(1, 90), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(3, 900)]
    rows += rows[-3:]
    result = mixed(spark, rows, F.array("source")).collect()
    size = lambda text: len(re.findall(r"[^ \t-\r]+", text or ""))
    assert sorted((r["doc_id"] or 0, r["size"]) for r in result) == sorted((i or 0, size(text)) for i, text, _ in rows)
    taken, sizes = Counter(), Counter()
    for row in result:
        assert 0 <= row["copies"] <= 3
        taken[row["sources"][0]["source"]] += row["copies"] * row["size"]
        sizes[row["sources"][0]["source"]] += row["size"]
    targets = source_targets(sizes, sum(sizes.values()), (5, 2, 1), 3)
    for row in result:
        source = row["sources"][0]
        assert (source["size"], source["target"]) == (sizes[source["source"]], targets[source["source"]])
    assert all(abs(taken[source] - target) <= 5 for source, target in targets.items())
    again = mixed(spark, rows[::-1], F.array("source")).collect()
    assert sorted(map(str, again)) == sorted(map(str, result))


def test_shared_documents_serve_the_source_that_lacks_words(spark):
    rows = [(i, "w " * 10, "a" if i < 20 else "both") for i in range(40)]
    sources = F.when(F.col("source") == "both", F.array(F.lit("a"), F.lit("b"))).otherwise(F.array("source"))
    result = mixed(spark, rows, sources, weights=(1, 1)).collect()
    # a has 400 words and b 200 of them; each may take 200, so each document goes in once
    assert {row["copies"] for row in result} == {1}


def test_no_documents_mix_to_nothing(spark):
    assert mixed(spark, [], F.array("source")).count() == 0
