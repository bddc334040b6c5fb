import math
import random

from pyspark.sql import functions as F

from parcelworks.llm import hard_negatives as module
from parcelworks.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int, dims string"


def expected(rows):
    known = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            known[vec_id] = label, [math.floor(256 * x) for x in vector]
    out = set()
    for anchor, (label, vector) in known.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, lab) for i, (lab, v) in known.items() if i != anchor and len(v) == len(vector))
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            inside = [(s, i) for s, i, lab in scores if lab != label and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside[:5], 1)}
    return out


def made_up(n, dims, pick):
    rows = [(i, [pick.choice([-0.5, 0.0, 0.25, 0.5]) + pick.random() / 9 for _ in range(dims)], pick.randrange(4), 1, "x") for i in range(n)]
    same = rows[0][1]
    return [(i, same if i % 3 == 0 else v, *rest) for i, v, *rest in rows]


def test_equals_comparing_every_row(spark, monkeypatch):
    monkeypatch.setattr(module, "TREE_ROWS", 150)
    monkeypatch.setattr(module, "ANCHOR_ROWS", 20)
    rows = [(i, [float(f"{x:.3f}") for x in v], *rest) for i, v, *rest in made_up(700, 6, random.Random(3))]
    odd = [(None, [1.0] * 6, 1), (1000, None, 1), (1010, [1.0] * 6, None), (1020, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (1030, [math.nan] * 6, 1), (1040, [math.inf] * 6, 2)]
    odd += [(1050, [1.0, 0.5], 1), (1051, [1.0, 0.25], 1), (1052, [0.9, 0.5], 2), (1060, [], 1), (1061, [], 1), (1062, [], 2), (1070, [0.1] * 6, 99)]
    rows += [(*r, 1, "x") for r in odd] + rows[:5]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    exact = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(exact))


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(vectors, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1, 1, "x")], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
