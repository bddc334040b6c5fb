from collections import Counter

from parcelworks.llm.texts import join_heavy_light


def test_heavy_and_light_keys_join_alike(spark):
    rows = [(0 if i % 3 == 0 else i // 4, i) for i in range(6000)]  # key 0 holds a third; most others have 2 or 3 rows
    sizes = Counter(key for key, _ in rows)
    listed = [(key, -key, n) for key, n in sizes.items() if key % 5 != 1]
    left = spark.createDataFrame(rows, "key long, place long")
    right = spark.createDataFrame(listed, "key long, value long, n long")
    expected = sorted((key, place, -key) for key, place in rows if key % 5 != 1)
    joined = join_heavy_light(left, right, ["key"], "n", len(rows))
    assert joined.columns == ["key", "place", "value"]
    assert sorted(map(tuple, joined.collect())) == expected
    assert join_heavy_light(left.limit(0), right.limit(0), ["key"], "n", 0).count() == 0
