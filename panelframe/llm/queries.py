"""The text operators applied to the stored tables: (spark, data folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm import (alignment, bpe, chat, contamination, language, line_rules, manifest, near_copies, packing, quality_model, seed_extend,
                            suffix_index, url_rules)
from panelframe.llm.sampling import sample_labels


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")

#: Sites that are always or never wanted; of several that fit, the longest decides.
SITES = [url_rules.site_rule(*rule) for rule in (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))]


def tokenize_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return bpe.decode(docs, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its byte strings that occur elsewhere too."""
    docs = suffix_index.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its word sequences that occur elsewhere too."""
    docs = seed_extend.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, linked from 85 % of all shingles in common."""
    docs = near_copies.groups(_table(spark, folder, "documents").select("doc_id", "text"), percent=85)
    return docs.select("doc_id", "n_shingles", "component_id", "kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document and whether it is good enough to keep."""
    docs = line_rules.judge(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                       "n_boilerplate_words", F.length("clean_text").cast("long").alias("clean_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers, names or units."""
    return contamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read them back from the result:
    digests of all turns and of the texts that are learned."""
    chats = chat.format_conversations(messages.withColumn("parts", chat.text_part(F.col("text"))))
    turns = chat.read_turns(F.col("formatted"))
    learned = F.transform(F.filter("pieces", lambda piece: piece["learned"]), lambda piece: chat.plain(piece["text"]))
    chats = chats.select("conv_id", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned"))
    both = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(both, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def _held_out(folds: int, fold: int):
    """Whether a document is kept from learning, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", _held_out(5, 0).alias("held_out"))
    network = language.learn(docs.where(~F.col("held_out")))
    return language.identify(docs, network).select("doc_id", "held_out", "lang_pred", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and the site rule that decided."""
    pages = url_rules.judge(_table(spark, folder, "pages").select("page_id", "url"), SITES)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from labels; a third of the documents is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", _held_out(3, 1).alias("held_out"))
    labels = _table(spark, folder, "labels").select("doc_id", "quality").where(~_held_out(3, 1))
    labelled = docs.join(sample_labels(labels, "doc_id", "quality", quality_model.TEXTS_PER_CLASS), "doc_id")
    return quality_model.rate(docs, quality_model.learn(labelled)).select("doc_id", "held_out", "score", "predicted")


def _tokenizer(name: str, folder: str | None) -> bytes:
    """The content of a tokenizer's file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def verified_documents(docs: DataFrame) -> DataFrame:
    """Prove documents by a Merkle manifest and check what was received of them.

    ``docs`` has the columns of documents and ``received``, the text that arrived.
    """
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", manifest.digest(*values, F.col("text")).alias("leaf"), manifest.digest(*values, F.col("received")).alias("arrived"))
    proven = manifest.prove(leaves, "leaf").withColumn("folded_root", manifest.fold(F.col("arrived"), F.col("path")))
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    docs = alignment.align(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizer("byte_bpe_50k.json", tokenizers),
                           _tokenizer("piece_bpe_32k.model", tokenizers))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    docs = alignment.score(docs.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))
    return docs.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of all documents in token sequences of one length, with a checksum of their ids."""
    pieces = packing.pack(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizer("byte_bpe_50k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
