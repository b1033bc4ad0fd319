"""A corpus prepared for training, stage by stage.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before
kept, and the folder of the other tables.  All but the last return documents
with the columns they came with, whatever their names; the last returns the index
of the token shards.

Null and empty texts have no language and go in the first stage.  Repeated rows are
near-duplicates where their ids differ, and stay or go together where they don't.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from rectiflow.llm import decontaminate, langid, mixing, neardup, tokens
from rectiflow.llm.queries import read
from rectiflow.session import run_dir
from rectiflow.sources.outputs import read_written


def apart(docs: DataFrame, used: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` of documents whose columns, but for the ``used`` ones, have names that
    no operator adds; the result has the documents' own columns under their own names."""
    names = {c: c if c in used else f"_document_{i}" for i, c in enumerate(docs.columns)}
    found = stage(docs.select(*[F.col(c).alias(name) for c, name in names.items()]))
    return found.select(*[F.col(name).alias(c) for c, name in names.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, or that no learned language explains
    better than the others together."""
    known = (F.col("lang_pred") != langid.UNDETERMINED) & (F.col("score") > 0.5)
    return apart(docs, ["doc_id", "text", "lang"],
                 lambda rows: langid.identify_languages(rows, langid.default_vocabulary()).where(known))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of every group of near-duplicates.

    Documents without an id stay, and so do all rows of an id that is kept.
    """
    found = neardup.near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return docs.join(found.where(~F.col("kept")), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = read(spark, folder, "benchmark")
    return apart(docs, ["text"], lambda rows: decontaminate.find_contamination(rows, items).where(F.size("hit_spans") == 0))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document comes as often as the mix takes its words, rounded.  Documents
    without a word or an id have no place in the mix.
    """
    size = mixing.word_count(F.col("text"))
    sized = read_written(spark, docs.select("doc_id", "source", size.alias("size")), run_dir(spark, "mix_sources"))
    copies = F.round(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    taken = (mixing.mix(sized).groupBy("doc_id").agg(F.max(copies).alias("copies")).where(F.col("copies") > 0))
    return apart(docs, ["doc_id"], lambda rows: rows.join(taken, "doc_id").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def write_token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mix into searchable shards and return their document index."""
    path = tokens.write_shards(docs, run_dir(spark, "corpus_tokens"), tokens.default_tokenizer())
    return tokens.document_index(tokens.read_shards(spark, path))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written and read again."""
    docs, root = read(spark, folder, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        docs = read_written(spark, stage(spark, docs, folder), f"{root}/{number}-{name}")
    return docs
