"""Near duplicates: documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

The join is size-aware. Texts with equal sets are one class, and only classes
are compared:

* A small set lists all its subsets of the sizes that a linked set must share
  with it; linked small sets always have a subset in common. Sets are small
  while that costs no more keys than a large set has.
* A large set is entered in inverted lists of shingles, but only with its
  rarest ones: linked sets of ``n`` shingles must share one of their
  ``n - 3n/4 + 1`` rarest. Shingles of a passage that many texts share come
  last in that order, so such a passage alone makes no pairs.

Only sets that may have a partner get that far. Pairs of least hashes under
``LISTS`` orders find them; a linked pair misses all of these with a
probability under 3e-9, of the order of a hash collision. Each class is first
compared with the one document it shares most of them with, which joins the
copies of a text however many there are. What the lists then compare are sets
of different components, and bounds on their sizes and on the parity of their
elements rule out most pairs. Every link is decided on the full sets.

Defined results: A-Z are lower-cased; a text of fewer than five words has its
whole sequence as one shingle; missing texts and texts without words have no
shingles and link with nothing; rows without ``doc_id`` are left unlinked.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil, comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions.workers import ship_by_value
from parcelworks.llm.components import connected_components
from parcelworks.llm.hashing import mixed, powers, word_hashes
from parcelworks.llm.texts import byte_slices, read_table, text_of, written

SHINGLE_WORDS = 5
LISTS = 24
PARITY_WORDS = 8  # of 64 bits
SLICE_BYTES = 1 << 20
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, subsets array<long>, parity array<long>"


def shared_sizes(size: int) -> range:
    """How many elements a set of ``size`` can have in common with a linked set: 3/7 of both sizes, rounded up."""
    return range(ceil(3 * size / 4), size + 1)


SMALL = max(n for n in range(1, 20) if sum(comb(n, c) for c in shared_sizes(n)) <= LISTS)


def _shingle_sets(texts: list[str]):
    """The texts' distinct shingle hashes, sorted within each text, and where each text's begin."""
    import numpy as np

    words, owner, _, _ = word_hashes([t.encode().lower() for t in texts])
    n = len(words)
    counts = np.bincount(owner, minlength=len(texts))
    last = np.cumsum(counts)
    size = np.minimum(counts, SHINGLE_WORDS)[owner]
    keep = np.arange(n) + size <= last[owner]
    weights, total = powers(0xD6E8FEB86659FD93, SHINGLE_WORDS), np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        part = np.zeros(n, np.uint64)
        part[: max(n - k, 0)] = words[k:] * weights[k]
        total += np.where(k < size, part, np.uint64(0))
    hashes, owner = mixed(total + size.astype(np.uint64), 3)[keep], owner[keep]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, owner, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])


def _sketches(batches):
    import numpy as np
    import pyarrow as pa

    for part in byte_slices(batches, "text", SLICE_BYTES):
        hashes, owner, bounds = _shingle_sets(part.column("text").to_pylist())
        rows, sizes = part.num_rows, np.diff(bounds)
        full = np.flatnonzero(sizes)
        heads = bounds[:-1][full]
        sums = np.zeros((2, rows), np.uint64)
        keys = np.zeros((rows, LISTS), np.uint64)
        if len(full):
            for i in (0, 1):
                sums[i, full] = np.add.reduceat(mixed(hashes, 4 + i), heads)
            for i in range(LISTS):
                pair = [np.minimum.reduceat(mixed(hashes, 10 + 2 * i + j), heads) for j in (0, 1)]
                keys[full, i] = mixed(pair[0] + mixed(pair[1], 6), 100 + i)
        bits = np.bincount(owner * (64 * PARITY_WORDS) + (hashes % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=rows * 64 * PARITY_WORDS)
        parity = np.packbits((bits & 1).astype(np.uint8)).view(np.int64)
        own, subsets = [], []
        for row, size in enumerate(sizes):
            own.append(keys[row].view(np.int64).tolist() if size > SMALL else [])
            listed = []
            if 0 < size <= SMALL * 4 // 3:
                elements = hashes[bounds[row] : bounds[row + 1]].tolist()
                for c in shared_sizes(int(size)):
                    listed += [hash((c, *subset)) for subset in combinations(elements, c)]
            subsets.append(listed)
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array(sizes.astype(np.int64)),
                *(pa.array(s.view(np.int64)) for s in sums),
                pa.array(own, pa.list_(pa.int64())),
                pa.array(subsets, pa.list_(pa.int64())),
                pa.ListArray.from_arrays(np.arange(0, len(parity) + 1, PARITY_WORDS, dtype=np.int32), parity),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "keys", "subsets", "parity"],
        )


def _element_lists(batches):
    import numpy as np
    import pyarrow as pa

    for part in byte_slices(batches, "text", SLICE_BYTES):
        hashes, _, bounds = _shingle_sets(part.column("text").to_pylist())
        elements = pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.view(np.int64))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), elements], ["doc_id", "elements"])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("of_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(one, "a").join(two, "b").where(100 * common >= 75 * union).select("a", "b")


def _differing_bits(a: str, b: str) -> Column:
    return reduce(Column.__add__, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PARITY_WORDS)])


def _rarest_elements(sets: DataFrame) -> DataFrame:
    """``(doc_id, key)`` for those of each large set's rarest elements that another set has too.

    Elements found in one set only come first in the order from rare to
    common; they take up places but need no list.
    """
    elements = sets.where(F.col("n_shingles") > SMALL).select("doc_id", "n_shingles", F.explode("elements").alias("key"))
    repeated = elements.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    places = F.floor(F.col("n_shingles") / 4) + 1 - (F.col("n_shingles") - F.size("common"))
    return (
        elements.join(repeated, "key")
        .groupBy("doc_id", "n_shingles")
        .agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("common"))
        .select("doc_id", F.explode(F.slice("common", F.lit(1), F.greatest(places, F.lit(0)).cast("int"))).alias("entry"))
        .select("doc_id", "entry.key")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's number of shingles and the smallest ``doc_id`` reachable from it by links."""
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    sketches = written(texts.mapInArrow(_sketches, SKETCH), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    members = sketches.select("doc_id", *same).join(classes, same, "left").select("doc_id", "n_shingles", "class_id")

    heads = sketches.join(classes, same).where("doc_id = class_id")
    lists = heads.select("doc_id", F.explode(F.array_distinct(F.concat("keys", "subsets"))).alias("key"))
    shared = lists.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    entries = written(lists.join(shared, "key").select("key", "doc_id", "first"), "lists")
    ids = entries.select("doc_id").distinct()
    sets = written(texts.join(ids, "doc_id", "left_semi").mapInArrow(_element_lists, "doc_id long, elements array<long>"), "sets")

    closest = (
        entries.where("doc_id != first")
        .groupBy("doc_id", "first")
        .count()
        .groupBy("doc_id")
        .agg(F.max(F.struct("count", "first")).alias("best"))
        .select(F.col("doc_id").alias("a"), F.col("best.first").alias("b"))
    )
    joined = connected_components(_linked(closest, sets))

    entries = entries.join(joined, entries["doc_id"] == joined["node"], "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    open_lists = entries.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    apart = entries.join(open_lists, "key").select("doc_id", "part").distinct()
    apart = written(apart.join(heads.select("doc_id", "n_shingles", "subsets", "parity"), "doc_id"), "apart")
    keys = apart.select("doc_id", F.explode(F.array_distinct("subsets")).alias("key")).unionByName(
        _rarest_elements(apart.select("doc_id", "n_shingles").join(sets, "doc_id"))
    )
    rest = written(keys.join(apart.drop("subsets"), "doc_id"), "keys")
    one, two = (rest.select(*(F.col(c).alias(f"{c}_{side}") for c in rest.columns)) for side in "ab")
    both = F.col("n_shingles_a") + F.col("n_shingles_b")
    across = (
        one.join(
            two,
            (F.col("key_a") == F.col("key_b"))
            & (F.col("part_a") < F.col("part_b"))
            & (7 * F.least("n_shingles_a", "n_shingles_b") >= 3 * both)
            & (7 * _differing_bits("parity_a", "parity_b") <= both),
        )
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"), "part_a", "part_b")
        .distinct()
    )
    across = written(across, "across")
    links = _linked(across.select("a", "b"), sets).join(across, ["a", "b"]).select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))
    merged = connected_components(links)
    parts = (
        joined.select(F.col("node").alias("class_id"), "component")
        .join(merged.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "full")
        .select(F.coalesce("class_id", "component").alias("class_id"), F.coalesce("whole", "component").alias("whole"))
    )
    return members.join(parts, "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("whole", "class_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that a near duplicate of smaller ``doc_id`` stands for, with all their columns."""
    gone = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(read_table(spark, tables_dir, "documents"))


ship_by_value(__name__)
