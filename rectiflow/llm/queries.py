"""The operators of this package applied to the tables of a folder.

Each function takes ``(spark, folder)``, reads whole tables and returns one
row per input row (or per result, where its docstring says so).
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, functions as F

from rectiflow.llm import (decontaminate, infill, langid, licenses, merkle, mixing, neardup, pages, pii, repeats,
                           search, substrings, tokens)
from rectiflow.session import run_dir
from rectiflow.sources.outputs import read_written
from rectiflow.sources.tables import table_pattern


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All of a table, files added later included."""
    return spark.read.parquet(table_pattern(folder, name))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into wavelet-matrix shards, read the shards back
    and give each document's place, length and checksum."""
    path = tokens.write_shards(read(spark, folder, "documents"), run_dir(spark, "token_shards"),
                               tokens.default_tokenizer())
    return tokens.document_index(tokens.read_shards(spark, path))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of
    the labelled ones."""
    found = langid.identify_languages(read(spark, folder, "documents"), langid.default_vocabulary())
    return found.select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each
    document, with sources weighing 3, 1 and 2 in turn."""
    sized = read(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    sized = read_written(spark, sized, run_dir(spark, "source_mix"))
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that lie in passages of benchmark items."""
    return decontaminate.contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85% of their three-word shingles."""
    return neardup.near_duplicates(read(spark, folder, "documents"), shingle_words=3, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth one."""
    return search.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license whose notice stands in a document, a row for each."""
    return licenses.find_licenses(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_text(read(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in every document."""
    return pii.personal_data_report(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of at least 50 words that stands in several documents."""
    return repeats.repeated_passages(read(spark, folder, "documents"))


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents rearranged for learning to fill in the middle:
    lengths, and checksums of the output and of the text restored from it."""
    found = infill.rearrange(read(spark, folder, "documents"))
    restored = F.sha2(infill.restore(F.col("output"), F.col("form")), 256)
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
                        restored.alias("restored_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle manifest of the corpus, by source, and
    whether its proof holds once capitals were lost in a fifth of the texts."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    lost = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaves = read(spark, folder, "documents").select(
        "doc_id", "source", merkle.digest(*map(F.col, fields), F.col("text")).alias("leaf"),
        F.when(lost, merkle.digest(*map(F.col, fields), lowered)).alias("changed"))
    proven = merkle.manifest(leaves, "source", "doc_id", "leaf")
    folded = merkle.fold(F.coalesce("row.changed", "row.leaf"), F.col("proof"))
    return (proven.select("row.doc_id", "row.leaf", "subroot", "root",
                          F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def first_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one
    has: how many words go, and a checksum of what is left."""
    found = substrings.remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
