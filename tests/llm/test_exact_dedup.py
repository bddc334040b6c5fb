import hashlib
import random
import re

from parcelworks.llm.exact_dedup import drop_duplicates, duplicate_groups

SPACES = re.compile(r"[\x20\x09-\x0D]")
SCHEMA = "doc_id long, text string, body string, digest int"


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(SPACES.sub("", text or ""), []).append((-len(text or ""), doc_id))
    keep = {k: min(v)[1] for k, v in groups.items()}
    out = []
    for doc_id, text, *_ in rows:
        key = SPACES.sub("", text or "")
        out.append((doc_id, keep[key], len(groups[key]), keep[key] == doc_id, hashlib.sha256(key.encode()).hexdigest()))
    return sorted(out)


def test_matches_grouping_by_hand(spark):
    pick = random.Random(4)
    texts = [None, "", " \n", "a b", "ab", "a\x0bb ", "a b", "É 1", "é1", "x" * 200_000, "x " * 200_000]
    rows = [(i, pick.choice(texts), "extra", 1) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert sorted(map(tuple, duplicate_groups(docs, salts=3).collect())) == expected(rows)
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r[1] for r in expected(rows)})


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", None, None), (1, "a", None, None), (2, "a", None, None)], SCHEMA)
    assert sorted((r.doc_id, r.kept, r.group_size) for r in duplicate_groups(docs).collect()) == [(1, True, 3), (1, True, 3), (2, False, 3)]
    assert duplicate_groups(docs.limit(0)).count() == 0
