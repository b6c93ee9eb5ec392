"""The operators applied to the tables of a folder.

Every function takes ``(spark, tables_dir)`` and returns one DataFrame over the
whole of the tables it names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.llm import fingerprints as prints
from patronlens.llm import embeddings, line_dedup, mixing, packing, quality, repeats, secret_scan, shingle_join, token_files, toxicity
from patronlens.llm.tables import sent, stored, word_count
from patronlens.queries import read_table
from patronlens.session import fresh_path


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality`` (best label of a document id, else null)."""
    best = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return docs.join(sent(best), "doc_id", "left")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("row_key"))
    docs = with_quality(docs, read_table(spark, tables_dir, "labels"))
    key = mixing.sampling_key(F.col("row_key"), mixing.quality_weight(F.col("quality")))
    docs = stored(docs.select("doc_id", "source", "size", key.alias("key")), "mix-sizes")
    return mixing.mix(docs, mixing.source_cuts(docs)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every text and of an edited copy whose second half is the next text's start."""
    docs = prints.with_next(prints.fingerprints(read_table(spark, tables_dir, "documents")), ["text", "sketch"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    docs = docs.withColumn("edited_sketch", prints.sketch(F.col("edited")))
    a = F.col("sketch")
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        prints.to_text(a).alias("fingerprint"), prints.to_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        prints.resemblance(a, F.col("edited_sketch")).alias("near_edited"),
        prints.resemblance(a, F.col("next_sketch")).alias("near_next"),
        prints.shingle_count(a).alias("n_shingles"))


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all texts as a token table, each ended by id 0, and read it back with checksums."""
    path = fresh_path(spark, "tokens")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(), path, end_id=0)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every piece of every text, each ended by id 1, in sequences of 2048 tokens."""
    return packing.packed_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(), end_id=1)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every text; labels of a fifth of the documents are held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every text; labels of a fifth of the documents are held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = stored(quality.measured(docs), "statistics")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = quality.score(rows, quality.train(rows, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of equal label within cosine 0.93: links, groups, and the one of each group to keep."""
    return embeddings.near_vectors(read_table(spark, tables_dir, "embeddings"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more over 4-word shingles."""
    return shingle_join.near_documents(read_table(spark, tables_dir, "documents"), width=4, threshold=0.85)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of credentials in every text, by pattern and by character models."""
    docs = secret_scan.with_patterns(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = secret_scan.scan(docs, secret_scan.train(docs))
    kinds = [kind for kind, *_ in secret_scan.PATTERNS]
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(secret_scan.listed(kinds), 256).alias("base_sha256"),
        secret_scan.listed([*kinds, "markov"]).alias("spans"), F.size("markov").cast("long").alias("n_markov"))


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text without the words of 35-word sequences that occur more than once."""
    kept = repeats.without_repeats(read_table(spark, tables_dir, "documents"), width=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def lines_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one matches within two edits."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs).select("doc_id", "removed_lines", "text")
