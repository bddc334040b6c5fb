import random
import re

from parcelworks.llm.components import connected_components
from parcelworks.llm.ngram_join import _rarest_elements, keep_one_of_each, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and part[a] != part[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    return sorted((i, len(s), part[i]) for i, s in sets.items())


def edited(pick, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[pick.randrange(len(words))] = pick.choice(["x", "Y y", "", "É"])
    return " ".join(words)


def test_equals_comparing_all_pairs(spark):
    pick = random.Random(8)
    new = lambda n: " ".join("".join(pick.choices("abcdefgh", k=3)) for _ in range(n))
    passage = new(60)
    texts = [None, "", " \n", "One", "one", "a b", "a b c d", "x " * 50_000]
    for size in (5, 7, 9, 11, 13, 14, 16, 40, 120, 300):
        for _ in range(6):
            base = new(size)
            texts += [base, base.upper(), *(edited(pick, base, pick.choice([1, 1, 2, size // 30 + 1])) for _ in range(6))]
        texts += [f"{new(20)} {passage} {new(20)}" for _ in range(5)]
    chain = new(200)
    for _ in range(25):  # a long chain, each text close to the one before it only
        chain = edited(pick, chain, 3)
        texts.append(chain)
    pick.shuffle(texts)
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    expected = by_hand(rows)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == expected
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in expected})
    assert near_duplicates(docs.limit(0)).count() == 0


def test_tables_of_a_single_short_text(spark):
    for text in ("one", "two words", "now three words", "and now four words"):
        docs = spark.createDataFrame([(7, text), (7, None)], "doc_id long, text string").limit(1)
        assert [tuple(r) for r in near_duplicates(docs).collect()] == [(7, 1, 7)]
        assert keep_one_of_each(docs).count() == 1


def test_components(spark):
    edges = [(5, 4), (4, 3), (3, 2), (2, 1), (9, 8), (8, 8), (20, 30), (30, 25), (30, 20)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(found) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: 8, 9: 8, 20: 20, 25: 20, 30: 20}


def test_a_shared_passage_makes_no_keys(spark):
    """Sets of 40 elements that share 25 common ones have enough rarer elements to be told apart."""
    rows = [(i, 40, [*range(25), *range(1000 * i, 1000 * i + 15)]) for i in range(1, 50)]
    close = [(100, 40, [*range(90_000, 90_040)]), (101, 41, [*range(90_003, 90_044)])]
    sets = spark.createDataFrame(rows + close, "doc_id long, n_shingles long, elements array<long>")
    found = _rarest_elements(sets).collect()
    assert {r.doc_id for r in found} == {100, 101}
    assert {r.key for r in found if r.doc_id == 100} & {r.key for r in found if r.doc_id == 101}
