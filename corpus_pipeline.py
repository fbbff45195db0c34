"""From raw documents to token ids, one stage after another.

Each stage takes ``(spark, docs, folder)``, with ``docs`` the documents that the
stage before kept, and returns the documents that it keeps; the last one returns
their tokens.  :func:`run` writes every stage as Parquet below
``spark.checkpoint.dir`` and reads it again for the next.

1. Documents without a language go: those without a letter.
2. One document of each group of near copies stays.
3. Byte strings of 200 bytes or more that occur elsewhere too are cut out.
4. Documents that hold a benchmark item go.
5. Texts become token ids.

Null texts have no language, so they go first.  Documents that repeat an id are
taken for copies if their texts are equal.  Columns other than those of the
documents are passed on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm import bpe, contamination, language, near_copies, repeats, suffix_index
from panelframe.session import fresh_work_path


def _packed(docs: DataFrame) -> DataFrame:
    """Ids and texts, with the other columns out of the operators' way."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("_rest"))


def _unpacked(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The documents' own columns, some of them changed."""
    own = {c: F.col(c) if c in ("doc_id", "text") else F.col(f"_rest.`{c}`") for c in columns}
    return docs.select(*[changed.get(c, value).alias(c) for c, value in own.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter; a missing language is filled in, as unknown if no document has one."""
    found = language.identify(_packed(docs), language.learn(docs)).where(F.col("text").rlike(r"\p{L}"))
    return _unpacked(found, docs.columns, lang=F.coalesce("_rest.lang", "lang_pred"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _unpacked(near_copies.representatives(_packed(docs)), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings that occur more than once out of the texts."""
    cut = suffix_index.remove_repeats(_packed(docs)).withColumn("text", suffix_index.clean_text())
    return _unpacked(cut, docs.columns, n_chars=F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, known by id and text, as ids may be null or repeated."""
    texts = repeats.keyed(_packed(docs), "doc_id", "text")
    leaks = contamination.find_leaks(texts, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col=repeats.KEY)
    return _unpacked(texts.join(leaks.select(repeats.KEY).distinct(), repeats.KEY, "left_anti"), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode(docs, ranks).select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
