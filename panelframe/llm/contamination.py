"""Benchmark decontamination by templates.

A question that was copied with other numbers, names or units is still leaked.
So texts are first brought to a template: numbers, names (capitalised words) and units after a number become typed placeholders, the rest
is lower-cased and stripped of punctuation.  Windows of template words are hashed
and joined: all windows of a benchmark item, and every ``STRIDE``-th of a
document, which is enough to meet any shared passage of ``WINDOW + STRIDE - 1``
words.  An item with fewer words is one window, looked for at every place.

A capital at the begin of a sentence may be a name's or not.  Documents are read as if
it were one.  Items are read both ways, so they also meet copies in lower case.

Windows with few literal words fit many texts.  They are joined on the values of
their slots as well, so they meet copies only, and the item's other windows alone
can be covered enough too.

A document is reported for an item if the windows met cover enough of the item, or
a long passage of it, and the slots are consistent: each value in the item stands
for one value in the document throughout.  Copies pass trivially; unrelated texts
that share a phrase do not cover an item.

A document may hold an item several times with different values, and an item may
repeat its own template.  So this is judged for each occurrence: for windows at the
same distance from their places in the item, for those at about the same distance
(words were put in or left out), and for all windows together.

Null and empty texts match nothing.  Repeated
benchmark rows count once; repeated documents are each reported.  Documents'
other columns are not read.

All of it is Spark expressions.  The benchmark side is broadcast only if Spark
finds it small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Template words of a window, step between a document's windows, literal words that a window needs to match with other values.
WINDOW, STRIDE, LITERALS = 8, 4, 5
#: Percentage of an item that must be met, or windows of it, which make a passage of 24 words.
COVERAGE, PASSAGE = 50, 5

#: Units of measure that may follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb lbs oz ml l s sec secs min mins h hr hrs seconds minutes hours days weeks "
         "months years miles meters metres kilometers kilometres inches feet yards grams kilograms pounds ounces liters "
         "litres gallons cents dollars euros percent degrees mph kmh").split()

#: Marks before the values of slots, the sign that joins the parts of a number, and the first sign after them.
_NUMBER, _NAME, _UNIT, _JOINT, _AFTER = "\x01", "\x02", "\x03", "\x04", "\x05"

#: Before a capital inside a sentence.
_INSIDE = r"(?<=[\p{Ll},;] .)"


def _words(text: Column, name_before: str = r"(?<![\p{L}\p{N}].)") -> Column:
    """Words in lower case without punctuation; values that fill a slot begin with its mark.

    ``name_before`` is what stands before a capital that makes a name.
    """
    text = F.regexp_replace(text, r"[\x01-\x04]", " ")
    text = F.regexp_replace(text, r"(?<=\p{N})[.,:/](?=\p{N})", _JOINT)
    text = F.regexp_replace(text, r"\p{N}(?<![\p{L}\p{N}\x04].)", f"{_NUMBER}$0")
    text = F.lower(F.regexp_replace(text, rf"\p{{Lu}}(?=\p{{Ll}}){name_before}", f"{_NAME}$0"))
    text = F.regexp_replace(text, rf"(\x01[\p{{N}}\x04]+) ?({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"$1 {_UNIT}$2")
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}\x01-\x04]+"), "")


def _windows(texts: DataFrame, *cuts: tuple[Column, Column, int]) -> DataFrame:
    """The windows of ``words``, each with its place, its hash, the values of its slots,
    whether these are open to change, and the number of words in the text; other columns are kept.

    A cut has the length of items that are one window (0 for others), the words of
    a window and the step between windows.
    """
    rest = [c for c in texts.columns if c != "words"]
    is_slot = lambda word: word < _AFTER
    words = (texts.withColumnRenamed("words", "_words").where(F.size("_words") > 0)
             .withColumn("_template", F.transform("_words", lambda word: F.xxhash64(
                 F.when(is_slot(word), F.substring(word, 1, 1)).otherwise(word))))
             .withColumn("_filled", F.exists("_words", is_slot)))

    def windows(whole: Column, width: Column, step: int) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size("_words") - width, F.lit(0)), F.lit(step))
        return F.when(F.size("_words") >= width, F.transform(places, lambda i: F.struct(
            i.alias("at"), whole.alias("whole"), width.alias("width"), F.xxhash64(F.slice("_template", i + 1, width)).alias("hash"),
            F.when(F.col("_filled"), F.filter(F.slice("_words", i + 1, width), is_slot)).alias("slots")))).otherwise(F.array())

    found = words.select(*rest, F.size("_words").alias("words"), F.explode(F.concat(*(windows(*cut) for cut in cuts))).alias("w"))
    return (found.select(*rest, "words", "w.*")
            .withColumn("open", F.coalesce(F.size("slots"), F.lit(0)) <= F.col("width") - LITERALS).drop("width")
            .withColumn("hash", F.when(F.col("open"), F.col("hash")).otherwise(F.xxhash64("hash", "slots"))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", coverage: int = COVERAGE) -> DataFrame:
    """Documents that hold benchmark items: (id, item, ``coverage`` in percent, ``same_values``).

    ``same_values`` is false if the item's numbers, names or units were changed wherever it occurs.
    """
    size = F.size("_words")
    short = size < WINDOW + STRIDE - 1
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    readings = F.array(_words(F.col("text")), _words(F.col("text"), _INSIDE))
    items = items.select("item", F.explode(readings).alias("words"))
    items = _windows(items, (F.when(short, size).otherwise(0), F.when(short, size).otherwise(WINDOW), 1)).distinct()
    lengths = [row.whole for row in items.where("whole > 0").select("whole").distinct().collect()]
    n_open = items.where("open").groupBy("item", "words").agg(F.count_distinct("at").alias("n_open"))
    items = items.join(n_open, ["item", "words"], "left").select(
        "item", F.col("words").alias("item_words"), F.coalesce("n_open", F.lit(0)).alias("n_open"), F.col("at").alias("item_at"),
        "hash", "whole", F.col("slots").alias("item_slots"))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), _words(F.col(text_col)).alias("words"))
    cuts = [(0, WINDOW, STRIDE), *((n, n, 1) for n in sorted(lengths))]
    met = _windows(texts, *((F.lit(n), F.lit(width), step) for n, width, step in cuts))
    met = met.join(items, ["hash", "whole"])
    values = F.transform(F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b")), lambda pair: pair)
    shift = (F.col("at") - F.col("item_at")) / F.col("item_words")
    occurrence = lambda kind, place: F.struct(F.lit(kind).alias("kind"), place.cast("long").alias("place"))
    met = met.withColumn("occurrence", F.explode(F.array(
        occurrence(0, F.col("at") - F.col("item_at")), occurrence(1, F.floor(shift)), occurrence(2, F.floor(shift + 0.5)),
        occurrence(3, F.lit(0)))))
    leaks = met.groupBy("key", "id", "item", "item_words", "n_open", "occurrence").agg(
        F.count_distinct("item_at").alias("n"), F.count_distinct(F.when(F.col("open"), F.col("item_at"))).alias("met_open"),
        F.array_distinct(F.flatten(F.collect_set(values))).alias("values"))
    # Each window met stands for STRIDE places of the item.  One alone may be a common phrase, unless a copy has no second.
    places = F.greatest(F.col("item_words") - WINDOW + 1, F.lit(1))
    part = lambda met, of: F.coalesce((100 * STRIDE * F.col(met) / F.nullif(of, F.lit(0))).cast("int"), F.lit(0))
    share = F.least(F.lit(100), F.greatest(part("n", places), part("met_open", F.col("n_open"))))
    enough = (F.col("n") >= F.least(F.lit(2), F.floor(places / STRIDE))) & ((share >= coverage) | (F.col("n") >= PASSAGE))
    one_each = F.size(F.array_distinct(F.transform("values", lambda pair: pair["a"]))) == F.size("values")
    same = F.forall("values", lambda pair: pair["a"].eqNullSafe(pair["b"]))
    return (leaks.withColumn("coverage", share).where(enough & one_each)
            .groupBy("key", "id", "item").agg(F.max("coverage").alias("coverage"), F.max(same).alias("same_values"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "same_values"))
