import hashlib
import random

from parcelworks.llm.licenses import NOTICES, TEXTS, find_licenses
from parcelworks.llm.line_dedup import BLANKS, UPPER, drop_repeated_lines

LOWER = str.maketrans(UPPER, UPPER.lower())


def key(line):
    return line.strip(BLANKS).translate(LOWER)


def test_repeated_lines_equal_counting_by_hand(spark):
    pick = random.Random(2)
    pool = ["", " ", "Menu", " menu\t", "MENU\r", "É", "é", "Cookies?", "a", "b\x0b", "long " * 5000] + [f"line {i}" for i in range(30)]
    rows = [(i, "\n".join(pick.choices(pool, k=pick.randrange(1, 90))), 1) for i in range(60)] + [(60, None, 1), (61, "", 1), (62, "Menu", 1), (63, "\n", 1)]
    seen = {}
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            seen.setdefault(key(line), set()).add(doc_id)
    expected = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(seen[key(x)]) < 40]
        expected.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int").repartition(5)
    assert sorted(map(tuple, drop_repeated_lines(docs, min_documents=40).collect())) == sorted(expected)
    assert any(e[2] > 0 for e in expected)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def pairs(text):
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return list(zip(words, words[1:]))


def bigrams(text):
    return set(pairs(text))


def keep_best(best, name, segment, other):
    dice = 2 * len(segment & other) / (len(segment) + len(other))
    if dice >= 0.8:
        best[name] = max(best.get(name, 0), dice)


def test_licenses_equal_comparing_every_template(spark):
    pick = random.Random(6)
    texts = [None, "", "word", "x " * 60_000, "MIT"]
    for _, notice in NOTICES:
        words = notice.split()
        for _ in range(6):
            edited = [w if pick.random() > 0.12 else "other" for w in words]
            texts.append(f"Some text first\n{' '.join(edited)}\nand more")
        texts.append("Intro.\n\n" + "\n".join(" ".join(words[i : i + 4]) for i in range(0, len(words), 4)) + "\n\nEnd.")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    for row in find_licenses(docs, NOTICES).collect():
        text = texts[row.doc_id] or ""
        in_order = pairs(text)
        segments = text.split("\n") + [p for p in text.split("\n\n") if "\n" in p]
        best = {}
        for segment in map(bigrams, segments):
            for name, notice in NOTICES:
                keep_best(best, name, segment, bigrams(notice))
        for name, notice in NOTICES:
            other, length = bigrams(notice), len(pairs(notice))
            for i, pair in enumerate(in_order):
                if pair in other:
                    keep_best(best, name, set(in_order[i : i + length]), other)
        assert row.licenses == sorted(best)
        if best:
            assert (row.license, round(row.dice, 9)) == min(((n, round(d, 9)) for n, d in best.items()), key=lambda x: (-x[1], x[0]))
    assert find_licenses(docs.limit(0)).count() == 0


def test_notices_inside_longer_lines(spark):
    texts = ["Copyright 2020 Acme. Licensed under the MIT License.", "Acme, 2020. All rights reserved. Contact us", "It was licensed to nobody"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.license, r.n_notices, r.dice) for r in find_licenses(docs).collect()}
    assert found == {0: ("MIT", 1, 1.0), 1: ("LicenseRef-All-Rights-Reserved", 1, 1.0), 2: (None, 0, None)}


def test_full_license_texts(spark):
    rows = [(i, f"Copyright 2020 Acme\n\n{text}\nint main() {{}}", name) for i, (name, text) in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string").repartition(4)
    found = {r.doc_id: (r.license, r.dice) for r in find_licenses(docs).collect()}
    assert found == {i: (name, 1.0) for i, _, name in rows}
