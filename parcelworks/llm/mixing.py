"""Mix sources to target weights: how many words of each document a training mix takes.

Each source gets a budget of words. Whole passes over the source come first;
what is left of the budget is fitted by documents of suitable lengths:

1. Documents are counted by exact length, which gives few rows however many
   documents there are (lengths adding up to N words are fewer than
   sqrt(2 N)).
2. For most of the budget, every length gives its proportional share, so the
   mix keeps the source's own blend of short and long texts. A bounded
   knapsack over the documents still free fits the remaining words, exactly
   if any choice of them can.
3. Which documents of a length are taken is decided by a seeded hash of their
   id, so a rerun takes the same ones.

Defined results: missing and empty texts have size 0 and are never taken;
documents without a source form a source of their own, the last; a source
without words has target 0; repeated rows are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.functions.workers import ship_by_value
from parcelworks.llm.texts import byte_slices, read_table, text_of, written

HASH_BUCKETS = 256  # split the documents of one length, which may be a third of all


def _sizes(batches):
    import pyarrow as pa

    for part in byte_slices(batches, "text"):
        counts = [len(text.split()) for text in part.column("text").cast(pa.binary()).to_pylist()]  # bytes split at ASCII white space only
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("source"), pa.array(counts, pa.int64())], ["doc_id", "source", "size"])


def subset_sum(lengths: list[int], free: list[int], budget: int) -> list[int]:
    """How many documents of each length to take, of those free, for a sum as near ``budget`` as possible (ties: below it)."""
    import numpy as np

    reached = np.zeros(2 * budget + 1, bool)
    reached[0] = True
    items: list[tuple[int, int]] = []
    through = np.full(len(reached), -1, np.int32)
    for i in np.argsort(lengths, kind="stable").tolist():
        left, copies = min(free[i], 2 * budget // max(lengths[i], 1)), 1
        while left > 0 and not reached[budget]:
            copies = min(copies, left)
            step = copies * lengths[i]
            new = np.flatnonzero(reached[:-step] & ~reached[step:]) + step
            through[new] = len(items)
            reached[new] = True
            items.append((i, copies))
            left, copies = left - copies, 2 * copies
    sums = np.flatnonzero(reached)
    rest = int(sums[np.argmin(np.abs(sums - budget))])
    taken = [0] * len(lengths)
    while rest:
        i, copies = items[through[rest]]
        taken[i] += copies
        rest -= copies * lengths[i]
    return taken


def fit_budget(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take for about ``budget`` words in all."""
    total = sum(n * size for n, size in zip(counts, lengths))
    fitted = min(budget, 2 * max(lengths, default=0))  # left to the knapsack
    taken = [n * (budget - fitted) // max(total, 1) for n in counts]
    rest = budget - sum(n * size for n, size in zip(taken, lengths))
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):  # shares were rounded down
        more = max(0, min(counts[i] - taken[i], (rest - fitted) // lengths[i]))
        taken[i] += more
        rest -= more * lengths[i]
    return [a + b for a, b in zip(taken, subset_sum(lengths, [n - t for n, t in zip(counts, taken)], rest))]


def _fit_source(rows):
    lengths, counts = rows["size"].tolist(), rows["n"].tolist()
    return rows[["source_no", "size"]].assign(picked=fit_budget(lengths, counts, int(rows["rest"].iloc[0])))


def source_targets(sources: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """Words to take from each source (``source_size``, ``weight``).

    ``share`` times all words are dealt by weight. No source gives more than
    ``most_repeats`` times its size; what it can't give is dealt to the others.
    """
    most = most_repeats * F.col("source_size")
    per_weight = -1.0
    while True:
        full = most <= F.col("weight") * F.lit(per_weight)
        left = sources.agg(
            (share * F.sum("source_size") - F.sum(F.when(full, most).otherwise(0))).alias("words"),
            F.sum(F.when(~full, F.col("weight"))).alias("weights"),
        ).first()
        higher = left["words"] / left["weights"] if left["weights"] else per_weight
        if higher <= per_weight or not left["weights"]:
            return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(per_weight)))
        per_weight = higher


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes: none, all of them, or all of them repeatedly.

    ``weights`` go to the sources in order of their names, over and over.
    """
    texts = docs.select("doc_id", docs["source"].cast("string").alias("source"), text_of(docs).alias("text"))
    sizes = written(texts.mapInArrow(_sizes, "doc_id long, source string, size long"), "sizes")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", number)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1)
    targets = source_targets(written(sources.withColumn("weight", weight), "sources"), share, most_repeats)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("passes", passes).withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    targets = written(targets.withColumnRenamed("source", "name"), "targets")

    draw = F.xxhash64(F.lit(seed), "doc_id")
    known = sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).withColumns({"draw": draw, "bucket": F.pmod(draw, F.lit(HASH_BUCKETS))})
    known = written(known.drop("source", "name", "weight"), "drawn")
    group = ["source_no", "size", "bucket"]
    counts = known.where("size > 0 and rest > 0").groupBy(*group, "rest").agg(F.count(F.lit(1)).alias("n"))
    by_length = counts.groupBy("source_no", "size", "rest").agg(F.sum("n").alias("n"))
    picked = by_length.groupBy("source_no").applyInPandas(_fit_source, "source_no int, size long, picked long")
    before = F.sum("n").over(Window.partitionBy("source_no", "size").orderBy("bucket")) - F.col("n")
    quota = counts.withColumn("before", before).join(picked, ["source_no", "size"]).select(*group, (F.col("picked") - F.col("before")).alias("quota"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("draw", "doc_id"))
    chosen = F.coalesce(place <= F.col("quota"), F.lit(False)).cast("long")
    return known.join(quota, group, "left").select("doc_id", "size", "source_size", "target", ((F.col("passes") + chosen) * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix_sources(read_table(spark, tables_dir, "documents"))


ship_by_value(__name__)
