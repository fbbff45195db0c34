"""The sample of each label holds its texts with the smallest hashes."""

from pyspark.sql import functions as F

from panelframe.llm.sampling import sample_texts


def test_smallest_hashes(spark):
    rows = [(f"made up {i}", "hot") for i in range(3000)] + [(f"other {i}", "rare") for i in range(40)] + [("same", "rare")] * 5
    df = spark.createDataFrame(rows, "text string, label string")
    wanted = {}
    for text, label, _ in df.distinct().withColumn("h", F.xxhash64("text")).orderBy("h").collect():
        wanted.setdefault(label, []).append(text)
    found = {}
    for row in sample_texts(df, 100).collect():
        found.setdefault(row.label, []).append(row.text)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v[:100]) for k, v in wanted.items()}
