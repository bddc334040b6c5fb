"""Spelling variants: words one typing error apart, and the common word that each rare one stands for.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such an edit changes their multisets of letters, read as binary
vectors, in one or two places. Near words are found by signatures made from
partitions of these vectors: with ``PARTS`` partitions, some choice of all but
one (an inserted letter) or all but two (a replaced one) is equal in both.
An edit also leaves one half of the word as it is. So the multiset is taken
from the other half and the untouched half is part of the signature, which
keeps words apart that merely use the same letters. Words that share a
signature meet in an equi-join and are compared exactly.

Defined results: words are runs of Latin letters, A-Z in lower case; missing
and empty texts have no words; repeated documents count each time; without
near words, or if none is common enough, a word is its own root.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.workers import ship_by_value
from parcelworks.llm.hashing import mixed, range_hashes
from parcelworks.llm.texts import byte_slices, text_of, written

PARTS = 3


def letter_runs(low: bytes):
    """Starts and ends of the runs of a-z and U+00C0 to U+00FF in UTF-8 text that ends with another character."""
    import numpy as np

    data = np.frombuffer(low, np.uint8)
    lead = data == 0xC3  # first byte of U+00C0 to U+00FF
    letter = ((data >= 97) & (data <= 122)) | lead
    letter[1:] |= lead[:-1]
    change = np.flatnonzero(np.diff(letter, prepend=False))
    return change[::2], change[1::2]


def _batch_counts(batches):
    import numpy as np
    import pyarrow as pa

    for part in byte_slices(batches, "text"):
        low = b"\n".join(part.column("text").cast(pa.binary()).to_pylist()).lower() + b"\n"
        starts, ends = letter_runs(low)
        hashes = mixed(range_hashes(np.frombuffer(low, np.uint8).astype(np.uint64), starts, ends) + (ends - starts).astype(np.uint64))
        _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        words = [low[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts."""
    texts = docs.select(text_of(docs).alias("text"))
    return texts.mapInArrow(_batch_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _partitions(letters: str) -> list[str]:
    """The multiset's elements (a letter and its how-manieth occurrence), dealt to ``PARTS`` partitions."""
    parts = [""] * PARTS
    last, nth = "", 0
    for letter in sorted(letters):
        nth = nth + 1 if letter == last else 0
        last = letter
        parts[(ord(letter) + nth) % PARTS] += letter
    return parts


def signatures(word: str) -> list[str]:
    """Texts of which two near words have at least one in common."""
    out = []
    for longer in (len(word), len(word) + 1):
        half = longer // 2
        cut = half - (longer > len(word))  # where the second half begins if the missing letter was in the first
        for side, same, rest in (("<", word[:half], word[half:]), (">", word[cut:], word[:cut])):
            parts = _partitions(rest)
            for left_out in range(1, 2 + (longer == len(word))):
                for kept in combinations(range(PARTS), PARTS - left_out):
                    out.append(f"{longer}{side}{same} " + " ".join(f"{i}{parts[i]}" for i in kept))
    return out


def _signed(batches):
    import pyarrow as pa

    for batch in batches:
        found = pa.array([signatures(word) for word in batch.column("word").to_pylist()], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), found], ["word", "n", "signatures"])


def near_words(words: DataFrame) -> DataFrame:
    """Each word (``word``, ``n``) with each of its near words and how often that occurs."""
    signed = words.mapInArrow(_signed, "word string, n long, signatures array<string>")
    keyed = written(signed.select(F.explode("signatures").alias("key"), "word", "n").withColumn("key", F.xxhash64("key")), "signatures")
    one, two = (keyed.select("key", F.col("word").alias(f"word_{side}"), F.col("n").alias(f"n_{side}")) for side in "ab")
    pairs = one.join(two, "key").where((F.col("word_a") < F.col("word_b")) & (F.levenshtein("word_a", "word_b", 1) == 1))
    pairs = pairs.drop("key").distinct()
    both = F.array(
        F.struct(F.col("word_a").alias("word"), F.col("word_b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("word_b").alias("word"), F.col("word_a").alias("near"), F.col("n_a").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` up to the last form, ``root``; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        roots = moved.select("word", "root")
        if moved.where("further is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times_as_common: int = 5) -> DataFrame:
    """Each word's count, its near words, and the word it is probably a misspelling of.

    ``form`` is the most common near word (ties: the first by code point), if
    it occurs ``times_as_common`` times as often; ``root`` follows the forms
    to the last one.
    """
    counted = word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words = written(counted, "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    common = -F.col("best.rank") >= times_as_common * F.col("n")
    found = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"),
        F.when(common, -F.col("best.rank")).alias("form_n"),
    )
    found = written(found, "forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


ship_by_value(__name__)
