"""Repeated lines: lines found in many documents are dropped everywhere.

Only hashes of the lines are shuffled, range-partitioned by hash and document
and sorted by position, so a line that a third of all documents share is spread
over many tasks, and each document's first occurrence streams out in order. What
returns to a document is a compressed keep bitmap: 64-line words with a bit for
each dropped line, and no word where all lines stay.

Defined results: a missing or empty text is one empty line; blank lines are
never dropped; a text that loses all its lines is empty; documents are told
apart by ``doc_id``, and rows without one keep all their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.llm.texts import join_heavy_light, read_table, text_of, written

MIN_DOCUMENTS = 10
MIN_CHARS = 1
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case."""
    inner = F.btrim(line, F.lit(BLANKS))
    # lower() would also change other letters, so it serves only lines that have none.
    return F.when(F.length(inner) == F.octet_length(inner), F.lower(inner)).otherwise(F.translate(inner, UPPER, UPPER.lower()))


def dropped_line_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """For each document that loses lines, ``dropped``: bits of the lost lines by 64-line word."""
    lines = docs.where(docs["doc_id"].isNotNull()).select("doc_id", F.posexplode(F.split(text_of(docs), "\n")).alias("line_no", "line"))
    hashed = (
        lines.select("doc_id", "line_no", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "line_no", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))
    )
    in_order = Window.partitionBy("a", "b", "doc_id").orderBy("line_no")
    ordered = hashed.repartitionByRange("a", "b", "doc_id").sortWithinPartitions("a", "b", "doc_id", "line_no")
    ordered = written(ordered.withColumn("first", F.row_number().over(in_order) == 1), "lines")
    counts = ordered.groupBy("a", "b").agg(F.count_if("first").alias("documents"), F.count(F.lit(1)).alias("n"))
    frequent = counts.where(F.col("documents") >= min_documents).select("a", "b", "n")
    word, bit = F.shiftright("line_no", 6), F.expr("shiftleft(1L, line_no & 63)")
    return (
        join_heavy_light(ordered, frequent, ["a", "b"], "n", ordered.count())
        .groupBy("doc_id", word.alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Each document's remaining text, with the number of its lines before and of those dropped."""
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    lines = F.split("text", "\n")

    def stays(_line: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at("dropped", F.shiftright(i, 6)), F.lit(0))
        return F.getbit(bits, F.pmod(i, F.lit(64))) == 0

    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    n_dropped = F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    return texts.join(dropped_line_bitmaps(docs, min_documents, min_chars), "doc_id", "left").select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"), F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"), kept.alias("text")
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
