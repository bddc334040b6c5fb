import random

from parcelworks.llm.passages import drop_repeated_passages


def by_hand(rows):
    first = {}
    texts = {doc_id: (text or "").encode().split() for doc_id, text, *_ in rows}
    for doc_id in sorted(texts):
        words = texts[doc_id]
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), doc_id)
    out = []
    for doc_id, words in texts.items():
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out)


def test_equals_comparing_all_windows(spark):
    pick = random.Random(11)
    new = lambda n: ["".join(pick.choices("abcdé", k=3)) for _ in range(n)]
    passages = [new(n) for n in (49, 50, 51, 60, 90, 300)] + [["la"] * 70, ["ab", "cd"] * 60]
    texts = [None, "", " \n", "a", " ".join(passages[1]), "x " * 40_000, "x " * 60]
    for _ in range(120):
        words = new(pick.randrange(30))
        for _ in range(pick.randrange(4)):
            passage = list(pick.choice(passages))
            if pick.random() < 0.4:
                passage[pick.randrange(len(passage))] = "Z"
            cut = pick.randrange(10) if pick.random() < 0.5 else 0
            words += passage[cut:] + new(pick.randrange(25))
        texts.append(pick.choice([" ", "\n", "  "]).join(words))
    pick.shuffle(texts)
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(6)
    expected = by_hand(rows)
    assert sum(e[2] > 0 for e in expected) > 50
    assert sorted(map(tuple, drop_repeated_passages(docs).collect())) == expected
    assert drop_repeated_passages(docs.limit(0)).count() == 0
