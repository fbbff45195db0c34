"""Quality rules on words and lines, with the frequency of lines across documents.

Counts within a text come first: words, symbols, lines that repeat, and words in
three-word windows that repeat.  A text that is short or mostly repetition fails
there.  Then lines are compared across documents: each line is hashed in a
normal form (lower case, single blanks, digits as zeros), and the distinct texts
of a host that hold it are counted.  Lines in more than ``share`` of a host's
texts, and in more than ``least`` of them, are boilerplate and are removed.  A
document with too few words left, or with too small a part of them, is rejected.

Words end at spaces and ASCII controls 9 to 13.  Null and empty texts have no
words and fail.  Rows without a host form a host of their own.  Copies of a text
count once in a host.  Added columns replace columns of the same names.

All of it is Spark expressions; counts are aggregated before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.llm.joins import join_counts
from panelframe.llm.repeats import KEY, keyed
from panelframe.session import sized_broadcast

#: A text has at least so many words, and at most this percentage in repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 50
#: A boilerplate line is in more than this share of a host's texts, and in more than so many.
SHARE, LEAST = 0.05, 20
#: Percentage of its words that a document keeps at least without boilerplate.
MIN_LEFT = 30

_BLANKS = " \t\n\x0b\x0c\r"
_BLANK = r"[ \t\n\x0B\f\r]+"


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Repeated windows are found by sorting: a window's hash and place share one
    number, so equal windows are neighbours and their places come with them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    steps = docs.withColumn("_trimmed", F.btrim(text, F.lit(_BLANKS)))
    steps = steps.withColumn("_words", F.when(F.col("_trimmed") == "", F.array().cast("array<string>"))
                             .otherwise(F.split("_trimmed", _BLANK)))
    steps = steps.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
        "_lines": F.transform(lines, lambda line: F.xxhash64(line)),
        "_bits": F.length(F.bin(F.size("_words"))),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
    })
    steps = steps.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    steps = steps.withColumn("_windows", F.sort_array(F.expr(
        "transform(slice(_hashes, 1, greatest(size(_hashes) - 2, 0)),"
        " (x, i) -> shiftleft(xxhash64(x, _hashes[i + 1], _hashes[i + 2]), _bits) | i)")))
    steps = steps.withColumn("_places", F.sort_array(F.expr(
        "transform(filter(_windows, (x, i) -> shiftright(x ^ get(_windows, i + 1), _bits) <=> 0L"
        " or shiftright(x ^ get(_windows, i - 1), _bits) <=> 0L), x -> x & (shiftleft(1L, _bits) - 1))")))
    steps = steps.withColumn("n_repeat_words", _total(F.expr(
        "transform(_places, (p, i) -> least(3L, coalesce(get(_places, i + 1) - p, 3L)))")))
    return steps.drop("_trimmed", "_words", "_lines", "_bits", "_hashes", "_windows", "_places")


def boilerplate_lines(docs: DataFrame, host_col: str, text_col: str, share: float, least: int) -> DataFrame:
    """The boilerplate of each document that has any: (KEY, ``places`` of its lines in order, n_boilerplate_words).

    ``docs`` comes from :func:`repeats.keyed`.
    """
    host = F.coalesce(F.xxhash64(F.col(host_col).cast("string")), F.lit(0)).alias("host")
    text_id = F.xxhash64(text_col).alias("text_id")
    form = F.translate(F.lower(F.regexp_replace(text_col, r"[ \t\x0B\f\r]+", " ")), "123456789", "000000000")
    lines = F.transform(F.split(form, "\n"), lambda line: F.btrim(line))
    lines = (docs.select(KEY, host, text_id, F.posexplode(lines).alias("place", "line")).where("line != ''")
             .select(KEY, "host", "text_id", "place", F.xxhash64("line").alias("line"),
                     (F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1).alias("words")))
    texts = docs.where(F.col(text_col).isNotNull()).select(host, text_id).groupBy("host").agg(
        F.count_distinct("text_id").alias("texts"))
    common = (lines.select("host", "line", "text_id").distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
              .where(F.col("n") > least).join(texts, "host").where(F.col("n") > share * F.col("texts")))
    return (join_counts(lines, common.select("host", "line"), ["line", "host"], "left_semi")
            .select(KEY, "place", "words").distinct()  # a repeated row brings its lines twice
            .groupBy(KEY).agg(F.sort_array(F.collect_list("place")).alias("places"), F.sum("words").alias("n_boilerplate_words")))


def _without(text: Column, places: Column) -> Column:
    """The text without the lines at ``places``: the runs of lines between them."""
    lines = F.split(text, "\n")
    before, after = F.concat(F.array(F.lit(-1)), places), F.concat(places, F.array(F.size(lines)))
    runs = F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))
    return F.array_join(F.flatten(runs), "\n")


def judge(docs: DataFrame, host_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
          share: float = SHARE, least: int = LEAST) -> DataFrame:
    """Add the counts, ``n_boilerplate_words``, ``clean_text`` without boilerplate lines, ``base_failed`` and the verdict ``kept``."""
    added = ("clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_boilerplate_words", "base_failed", "kept")
    docs = keyed(docs.drop(*added), id_col, text_col)
    # Few documents have boilerplate; while these are few enough, texts need no shuffle to meet them.
    boilerplate = sized_broadcast(boilerplate_lines(docs, host_col, text_col, share, least))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (text_counts(docs, text_col).join(boilerplate, KEY, "left").drop(KEY)
            .withColumn("clean_text", F.when(F.col("places").isNull(), F.col(text_col)).otherwise(_without(F.col(text_col), F.col("places")))).drop("places")
            .withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= MIN_WORDS) & (100 * left >= MIN_LEFT * F.col("n_words"))))
