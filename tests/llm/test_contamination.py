"""Leaked benchmark items are found, with other numbers and names too; clean texts are left alone."""

import random

from panelframe.llm import contamination

RNG = random.Random(4)


def words(n):
    return " ".join("".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 7))) for _ in range(n))


# A made-up question, once with other values and once with values that do not fit together.
QUESTION = ("A train leaves the station at 40 km per hour and meets Anna after 3 hours, "
            "then Anna walks back for 40 minutes with a dog that barks at every tree")
CHANGED = QUESTION.replace("40", "65").replace("Anna", "Bernd").replace("3 hours", "7 days")
MIXED = QUESTION.replace("40 km", "65 km").replace("meets Anna", "meets Bernd")


def test_leaks(spark):
    long = words(200)
    items = [words(30) for _ in range(5)] + [QUESTION, None, "", "too short", long]
    docs = [(i, f"{words(40)} {item} {words(50)}") for i, item in enumerate(items[:6])]
    docs += [(10, f"{words(25)}. {CHANGED}. {words(9)}"), (11, MIXED), (12, items[0].upper().replace(" ", ", ")), (13, None), (14, ""),
             (15, words(500)), (18, words(20) + " " + " ".join(long.split()[60:100])), (16, " ".join(items[1].split()[:10]) + words(80)), (17, items[2]), (17, items[2])]
    found = contamination.find_leaks(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, hash string"),
        spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(6)} | {(10, 5), (12, 0), (17, 2), (18, 9)}
    assert {r.doc_id for r in found if not r.same_values} == {10}


def found_in(spark, item, texts):
    """The texts, by their places in the list, in which an item is found."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id for r in contamination.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}


def test_each_occurrence_counts(spark):
    # Made-up exercises: one question with several values, and one whose sentences are alike.
    worksheets = [f"{words(n)} {QUESTION} {words(5)} {CHANGED} {words(9)}" for n in range(20, 24)]
    assert found_in(spark, QUESTION, worksheets) == {0, 1, 2, 3}
    parallel = "Today Tom buys a red pen for 5 dollars in the shop and then Ann buys a red pen for 7 dollars in the shop"
    assert found_in(spark, parallel, [f"{words(n)} {parallel} {words(9)}" for n in range(20, 24)]) == {0, 1, 2, 3}


def test_names_at_sentence_starts(spark):
    # A made-up word problem in which each sentence begins with a name.
    problem = "Tom bought 12 pens on Monday. Tom gave 5 pens to his sister and lost one. Anna has twice as many pens as he kept. How many pens does Anna have?"
    changed = problem.replace("Tom", "Karl").replace("Anna", "Petra").replace("12", "31").replace("5", "8")
    texts = [f"{words(n)}. {text} {words(9)}" for text in (problem, changed, problem.lower()) for n in range(20, 24)]
    assert found_in(spark, problem, texts + [words(200)]) == set(range(12))


def test_many_values(spark):
    for item in ("Compute 12 + 7 - 45 + 3 - 28 + 91 and then divide by 4.", "Sort 31 4 15 92 65 35 89 79 32 38 46 26"):
        assert found_in(spark, item, [f"{words(n)} {item} {words(9)}" for n in range(20, 24)] + [words(99)]) == {0, 1, 2, 3}, item


def test_short_items(spark):
    items = [words(n) + "." for n in (3, 7, 8, 9, 10, 11, 14)] + ["What is 3 plus 4?"]
    docs = [(10 * i + n, f"{words(20 + n)} {item} {words(9)}") for i, item in enumerate(items) for n in range(4)]
    docs += [(100, "So what is 5 plus 6? " + words(20)), (101, items[0])]
    found = contamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10 * i + n, i) for i in range(len(items)) for n in range(4)} | {(101, 0)}


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, QUESTION)]))
    assert contamination.find_leaks(none, one).collect() == [] == contamination.find_leaks(one, none).collect()
