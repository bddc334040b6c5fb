"""Repeated passages: 50 or more words in a row that an earlier document also has.

Every window of 50 words is filed under its rarest-looking phrase, the 8 words
in it with the least hash. Copies of a passage choose the same phrases, so only
phrases found in two documents matter. The windows that share a phrase form a
block of about 70 words:

* Equal blocks settle all their windows at once, for the document with the
  smallest id keeps them and the others lose them.
* Only where a phrase stands in different blocks, at the edges of passages, are
  single windows compared, once for each distinct block.

Everything is grouped by content hashes of 128 bits with partial aggregation, so
a passage that a third of all documents share is combined before the shuffle,
and joined back without one.

Defined results: words are runs of characters other than ASCII white space; a
missing text has none; passages repeated only within one document stay; a text
of fewer than 50 words loses nothing; documents are told apart by ``doc_id``,
and rows without one lose nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions.workers import ship_by_value
from parcelworks.llm.hashing import mixed, range_hashes, word_hashes
from parcelworks.llm.texts import byte_slices, join_heavy_light, read_table, text_of, written

WINDOW = 50
PHRASE = 8
SLICE_BYTES = 1 << 20
BLOCKS = "doc_id long, phrase long, a long, b long, start int, end int"


def _least_phrases(phrases, span: int):
    """For each position, where the least of the next ``span`` phrase hashes stands; the first one on ties."""
    import numpy as np

    def lesser(one, two):
        return np.where(phrases[two] < phrases[one], two, one)

    places, covered = np.arange(len(phrases)), 1
    while covered < span:
        step = min(covered, span - covered)
        places = np.concatenate([lesser(places[:-step], places[step:]), places[-step:]])
        covered += step
    return places


def _blocks(batches):
    """Blocks of windows with the same least phrase, by document."""
    import numpy as np
    import pyarrow as pa

    for part in byte_slices(batches, "text", SLICE_BYTES):
        words, owner, _, _ = word_hashes([t.encode() for t in part.column("text").to_pylist()])
        n = len(words) - WINDOW + 1
        if n < 1:
            continue
        at = np.arange(len(words) - PHRASE + 1)
        phrases = mixed(range_hashes(words, at, at + PHRASE), 7)
        least = _least_phrases(phrases, WINDOW - PHRASE + 1)[:n]
        starts = np.flatnonzero(owner[:n] == owner[WINDOW - 1 :])
        if not len(starts):
            continue
        new = np.ones(len(starts), bool)
        new[1:] = (least[starts[1:]] != least[starts[:-1]]) | (owner[starts[1:]] != owner[starts[:-1]])
        first = starts[new]
        last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1] + WINDOW
        begin = np.searchsorted(owner, owner[first])
        columns = [phrases[least[first]], *(range_hashes(mixed(words, seed), first, last) for seed in (8, 9))]
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id").take(pa.array(owner[first])),
                *(pa.array(c.view(np.int64)) for c in columns),
                pa.array((first - begin).astype(np.int32)),
                pa.array((last - begin).astype(np.int32)),
            ],
            ["doc_id", "phrase", "a", "b", "start", "end"],
        )


def _windows(batches):
    """Every window inside the listed blocks of each document."""
    import numpy as np
    import pyarrow as pa

    for part in byte_slices(batches, "text", SLICE_BYTES):
        words, owner, _, _ = word_hashes([t.encode() for t in part.column("text").to_pylist()])
        begin = np.searchsorted(owner, np.arange(part.num_rows))
        lists = part.column("blocks")
        row = np.repeat(np.arange(part.num_rows), np.array([len(x) for x in lists]))
        spans = lists.flatten()
        low, high = (spans.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
        count = high - low - WINDOW + 1
        row, low = np.repeat(row, count), np.repeat(low, count)
        start = low + np.arange(len(low)) - np.repeat(np.cumsum(count) - count, count)
        at = begin[row] + start
        columns = [range_hashes(mixed(words, seed), at, at + WINDOW).view(np.int64) for seed in (8, 9)]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(row)), *map(pa.array, columns), pa.array(start.astype(np.int32))], ["doc_id", "a", "b", "start"]
        )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, end)``: stretches of words, counted from 0, that an earlier document also has. They may overlap."""
    texts = docs.where(docs["doc_id"].isNotNull()).select("doc_id", text_of(docs).alias("text"))
    blocks = written(texts.mapInArrow(_blocks, BLOCKS), "blocks")
    rows = F.count(F.lit(1)).alias("n")
    phrases = blocks.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), rows)
    recurring = phrases.where("low < high").select("phrase", "n")
    blocks = written(join_heavy_light(blocks, recurring, ["phrase"], "n", blocks.count()), "recurring")

    content = ["phrase", "a", "b"]
    firsts = blocks.groupBy(*content).agg(F.min("doc_id").alias("first"), rows)
    edges = firsts.groupBy("phrase").count().where("count > 1").select("phrase")
    settled = written(join_heavy_light(blocks, firsts, content, "n", blocks.count()), "settled")
    open_blocks = settled.where("doc_id = first").join(edges, "phrase").groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("blocks"))
    windows = written(texts.join(open_blocks, "doc_id").mapInArrow(_windows, "doc_id long, a long, b long, start int"), "windows")
    earliest = windows.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return (
        settled.where("first < doc_id")
        .select("doc_id", "start", "end")
        .union(windows.join(earliest, ["a", "b"]).where("first < doc_id").select("doc_id", "start", (F.col("start") + WINDOW).alias("end")))
    )


def _kept_texts(batches):
    import numpy as np
    import pyarrow as pa

    for part in byte_slices(batches, "text"):
        totals, removed, kept = [], [], []
        for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
            words = text.encode().split()
            totals.append(len(words))
            if spans:
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, [s["start"] for s in spans], 1)
                np.add.at(depth, [s["end"] for s in spans], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document's remaining words, joined by blanks, with the number of words before and of those removed."""
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    return texts.join(spans, "doc_id", "left").mapInArrow(_kept_texts, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


ship_by_value(__name__)
