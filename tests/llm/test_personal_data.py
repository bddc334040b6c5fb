"""All addresses and numbers here are made up for the tests."""

import random
import re

from parcelworks.llm.personal_data import find_personal_data, sanitise, with_base_spans
from parcelworks.llm.texts import read_table

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def spans(text, kind):
    return [m.span() for m in re.finditer(BASE[kind], text or "") if valid(kind, m.group())]


def test_base_spans_equal_the_plain_patterns(spark, data_root):
    pick = random.Random(9)
    bits = ["4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "007.08.1.0", "a@b.c", "x_y%z@q-r.s.t", "@", ".", "+", "-",
            "+49 (30) 123-4567", "1", "12", " ", "é", "😀", "a", "_", "a@b.c_d@e.f", "\n", "0" * 50, "(", "5500-0000-0000-0004"]
    texts = [None, "", "1" * 60_000, "1 " * 40_000, "a." * 40_000, "a@b" + ".c" * 40_000] + ["".join(pick.choices(bits, k=pick.randrange(1, 12))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t or "") for i, t in enumerate(texts)], "doc_id long, text string")
    more = read_table(spark, str(data_root / "sf0.01"), "documents").select("doc_id", "text")
    for row in with_base_spans(docs).collect() + with_base_spans(more).collect():
        for kind in BASE:
            assert [(s.start, s.end) for s in row[kind]] == spans(row.text, kind), (kind, row.text[:200])


def test_terms_that_disclose_a_value(spark):
    rows = [(1, "Call Zorbelina at zo@example.org today"), (2, "zorbelina: ZO@example.org today"), (3, "nothing today"), (4, "other today"), (5, "plain today"), (6, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, term string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found == {1: [("term", 5, 14), ("email", 18, 32)], 2: [("term", 0, 9), ("email", 11, 25)], 3: [], 4: [], 5: [], 6: []}
    clean = dict(sanitise(docs).collect())
    assert clean[1] == "Call  at [EMAIL] today" and clean[3] == "nothing today" and clean[6] == ""
    assert find_personal_data(docs.limit(0)).count() == 0


def test_short_names_disclose_a_value_and_common_short_words_do_not(spark):
    rows = [(1, "Ask Kim at kl@example.org"), (2, "write to 李明, at kl@example.org"), (3, "KIM: kl@example.org"), (4, "李明 kl@example.org")]
    rows += [(i, "we met at noon") for i in range(5, 9)]
    clean = dict(sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert clean[1] == "Ask  at [EMAIL]" and clean[2] == "write to , at [EMAIL]"
    assert clean[3] == ": [EMAIL]" and clean[4] == " [EMAIL]" and clean[5] == "we met at noon"
