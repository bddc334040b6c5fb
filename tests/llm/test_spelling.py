import random
import re
from collections import Counter
from itertools import product

from parcelworks.llm.spelling import last_forms, signatures, spelling_variants

SCHEMA = "doc_id long, text string, n int, word string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] or (len(a) == len(b) and a[at + 1 :] == b[at + 1 :]))


def expected(texts, letters, least, times):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if words[v] >= times * words[w]}
    out = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, n, len(near[w]), form.get(w), words.get(form.get(w)), root))
    return out


def test_near_words_always_share_a_signature():
    words = ["".join(w) for n in (1, 2, 3, 4, 5) for w in product("abé", repeat=n)]
    signed = {w: set(signatures(w)) for w in words}
    assert all(signed[a] & signed[b] for a in words for b in words if one_edit(a, b))


def test_equals_comparing_all_pairs(spark):
    pick = random.Random(8)
    texts = [None, "", "1 2 3", "É× ÷é " * 3, "y" * 50_000]
    for _ in range(400):
        word = pick.choice(["letters", "ballot", "Éclair", "aaaaaa"])
        for _ in range(pick.choice([0, 0, 0, 1, 1, 2])):
            i = pick.randrange(len(word))
            word = pick.choice([word[:i] + word[i + 1 :], word[:i] + pick.choice("abt") + word[i:], word[:i] + pick.choice("lae") + word[i + 1 :]])
        texts.append(f"{word},{word}-{word.upper()} x")
    rows = [(i // 2, t, 1, "other") for i, t in enumerate(texts)]
    found = spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(5), 5, 2, 3)
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert {tuple(r) for r in found.collect()} == expected(texts, 5, 2, 3)
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chains_of_forms_end_at_the_last(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)], "word string, form string")
    assert {tuple(r) for r in last_forms(chain).collect()} == {(f"w{i}", "w11") for i in range(11)}
