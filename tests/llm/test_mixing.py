import random
from itertools import product

import pytest

from parcelworks.llm.mixing import fit_budget, mix_sources, subset_sum

SCHEMA = "doc_id long, source string, text string, size int, target int, n int"


def test_subset_sum_equals_trying_every_choice():
    pick = random.Random(2)
    for _ in range(150):
        lengths = pick.sample(range(1, 12), 3)
        free = [pick.randrange(4) for _ in lengths]
        budget = pick.randrange(30)
        taken = subset_sum(lengths, free, budget)
        sums = [sum(a * b for a, b in zip(choice, lengths)) for choice in product(*(range(n + 1) for n in free))]
        assert all(0 <= t <= n for t, n in zip(taken, free))
        assert abs(sum(a * b for a, b in zip(taken, lengths)) - budget) == min(abs(s - budget) for s in sums)


def test_budget_is_met_exactly_and_keeps_the_blend_of_lengths():
    lengths, counts = [3, 50, 400, 9000], [5000, 3000, 900, 40]
    budget = 300_001
    taken = fit_budget(lengths, counts, budget)
    assert sum(a * b for a, b in zip(taken, lengths)) == budget
    assert all(0 <= t <= n for t, n in zip(taken, counts))
    share = budget / sum(a * b for a, b in zip(lengths, counts))
    assert taken[1] / counts[1] == pytest.approx(share, abs=0.1)


def expected_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, words = set(), share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        left = words - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[r] for r in rest) for s in names}
        more = {s for s in rest if target[s] > most * sizes[s]}
        if not more:
            return target
        full |= more


def test_targets_and_documents(spark):
    pick = random.Random(5)
    rows = [(i, pick.choice(["a", "b", "B", "", None, "é"]), pick.choice(["w " * pick.randrange(60), "one two\x0bthree x", "", None]), 1, 2, 3) for i in range(900)]
    rows += [(7_000 + i, "hot", "same five words every time", 1, 2, 3) for i in range(700)] + [(9_999, "b", "long " * 40_000, 1, 2, 3)]
    rows += [(i, "empty", "", 1, 2, 3) for i in (10_001, 10_002)] + rows[:3]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = mix_sources(docs).collect()
    sizes, source = {}, {}
    for doc_id, name, text, *_ in rows:
        source[doc_id] = name
        sizes[name] = sizes.get(name, 0) + len((text or "").encode().split())
    target = expected_targets(sizes, (3, 1, 2), 1.5, 2)
    assert len(found) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(target[source[r.doc_id]])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes if s not in ("hot", "b"))
    assert abs(taken["hot"] - target["hot"]) <= 2.5  # only texts of five words
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix_sources(docs.repartition(3)).collect()))
    assert mix_sources(docs.limit(0)).count() == 0
