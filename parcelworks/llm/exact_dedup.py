"""Exact duplicates: texts that are identical once white space is removed.

Copies are combined in three stages so that no task ever sees a whole group:
each scan task first merges its own copies, the survivors meet in salted
groups, and the winners of the salts are combined last. Every stage groups by
the full text next to its digest, so two texts are merged only if they are
equal. The decision then travels back to the documents by digest.

Defined results: a missing text is empty, and all empty texts are copies of
each other; ties go to the smallest ``doc_id``; repeated rows of the winner all
stay; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.texts import SPACE, read_table, text_of

SALTS = 16


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document: which document of its group stays, and the group's size.

    The longest original text stays, then the smallest ``doc_id``.
    """
    text = text_of(docs)
    bodies = docs.select(
        docs["doc_id"], F.length(text).alias("n_chars"), F.regexp_replace(text, f"{SPACE}+", "").alias("body")
    ).withColumns({"digest": F.sha2("body", 256), "check": F.xxhash64("body")})
    salted = (
        bodies.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("digest", "check", "salt", "body", "n_chars")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    )
    winners = (
        salted.groupBy("digest", "check", "body")
        .agg(
            F.max(F.struct(F.col("n_chars"), (-F.col("doc_id")).alias("rank"), F.col("doc_id"))).alias("best"),
            F.sum("copies").alias("group_size"),
        )
        .select("digest", "check", F.col("best.doc_id").alias("keep_id"), "group_size")
    )
    return (
        bodies.select("doc_id", "digest", "check")
        .join(winners, ["digest", "check"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_groups(read_table(spark, tables_dir, "documents"))
