"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``: the
documents its predecessor kept, and the folder of the other tables. All but the
last return documents again, with the same columns. ``run`` applies them one
after the other and writes each result to the shared folder, where the next
stage reads it; then the documents before it are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.llm import line_dedup, mixing, packing, shingle_join, toxicity
from patronlens.llm.queries import tokenizer_file, with_quality
from patronlens.llm.tables import only_last_stored, sent, stored, word_count
from patronlens.queries import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity is 0.5 or more; all labels may train the model."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all lines that match within two edits; drop documents of which nothing is left."""
    shorter = line_dedup.without_repeated_lines(docs).where("removed_lines = 0 or text rlike '[^ \\t\\n\\r]'")
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return shorter.select(*docs.columns)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Every document packed in ``row``, with ``key``: equal for rows equal in id and text."""
    return docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("key"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by Jaccard 0.8 or more over 5-word shingles.

    Rows equal in id and text count as one document. Which rows go is settled on
    keys alone; the texts of all others stay where they are.
    """
    rows = keyed_rows(docs)
    near = shingle_join.near_documents(rows.select(F.col("key").alias("doc_id"), "row.text"), width=5, threshold=0.8)
    groups = stored(near.groupBy(F.col("doc_id").alias("key")).agg(
        F.min("component_id").alias("keeper"), F.count("*").alias("times")), "near-groups")
    touched = sent(groups.where("key <> keeper or times > 1").select("key"))
    repeated = sent(groups.where("key = keeper and times > 1").select("key"))
    one_each = rows.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return rows.join(touched, "key", "left_anti").select("row.*").union(one_each.select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents so that sources, weighted 5, 2, 1 in turn, fill the same number of words."""
    labels = read_table(spark, sf_dir, "labels")
    rows = with_quality(keyed_rows(docs).select("row", "key", "row.doc_id", "row.source"), labels)
    rows = rows.withColumn("key", mixing.sampling_key(F.col("key"), mixing.quality_weight(F.col("quality"))))
    sizes = rows.select("source", "key", word_count(F.col("row.text")).alias("size"))
    taken = mixing.mix(rows.select("row", "source", "key"), mixing.source_cuts(stored(sizes, "stage-sizes")))
    return (taken.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the tokens of all documents into pieces and place them in sequences of 2048."""
    return packing.packed_documents(docs, tokenizer_file(), end_id=1)


STAGES = [
    ("toxicity", reject_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; tables written on the way are deleted again."""
    docs = read_table(spark, sf_dir, "documents")
    with only_last_stored(spark) as keep_last:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-"))
            keep_last()
    return docs
