import random

from hypothesis import given, settings
from hypothesis import strategies as st

from parcelworks.llm.decontamination import ItemMatcher, _masks, drop_contaminated, edit_distance_within, find_items


def distance_to_substring(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=30))
def test_bit_parallel_distance_equals_the_table(pattern, text):
    assert edit_distance_within(_masks(pattern), len(pattern), text)[0] == distance_to_substring(pattern, text)


def test_every_item_within_its_budget_is_found():
    pick = random.Random(1)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(60))
    items = [(i, word()) for i in range(20)]
    matcher = ItemMatcher(items, 0.1)
    for _ in range(200):
        n = pick.randrange(20)
        text = list(items[n][1])
        for _ in range(pick.randrange(10)):
            at = pick.randrange(len(text))
            text[at : at + 1] = pick.choice(["", "z", "zz"])
        page = word() + "".join(text) + word()
        found = {matcher.items[k][0]: v for k, v in matcher.find(page).items()}
        for item_id, item in items:
            least = distance_to_substring(item, page)
            assert (item_id in found) == (least <= 6)
            if item_id in found:
                distance, start, end = found[item_id]
                assert distance == least == distance_to_substring(item, page[start:end])


def test_documents_with_items_go_and_odd_rows_stay(spark):
    item = "The quick brown fox jumps over the lazy dog and then rests in the long green grass"
    docs = spark.createDataFrame(
        [(1, f"Before. {item.upper()} after", 7), (2, None, 7), (3, "", 7), (4, "İ clean text " * 9000, 7),
         (5, "İ\n" + item.replace("brown", "brwn").replace(" and ", "\nand "), 7)],
        "doc_id long, text string, item_id int",
    )
    tests = spark.createDataFrame([(10, item), (11, item), (12, None), (13, "")], "item_id long, text string")
    found = find_items(docs, tests, block_chars=50).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(1, 10, 0), (1, 11, 0), (5, 10, 1), (5, 11, 1)]
    assert {(r.start, r.end) for r in found if r.doc_id == 1} == {(8, 8 + len(item))}
    kept = drop_contaminated(docs, tests)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert find_items(docs, tests.limit(0)).count() == 0
    assert find_items(docs.limit(0), tests).count() == 0
