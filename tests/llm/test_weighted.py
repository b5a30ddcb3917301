"""Weighted fingerprints: agreement estimates the generalised Jaccard similarity."""

import random
from collections import Counter

from pyspark.sql import functions as F

from fareclock.llm import weighted


def similarity(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def prints(spark, texts, samples=weighted.SAMPLES):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("fingerprint", F.lit(1))
    return {r.id: r.fingerprint for r in weighted.fingerprints(df, ["id"], samples=samples).collect()}


def test_agreement_estimates_similarity(spark):
    rng = random.Random(3)
    texts, count = [], 60
    for i in range(count):
        # Words of their own for each pair keep the errors independent.
        base = [f"{i}w{min(int(rng.expovariate(0.05)), 99)}" for _ in range(200)]
        cut = rng.randrange(201)
        texts += [" ".join(base), " ".join(base[:cut] + [f"{i}w{rng.randrange(50)}" for _ in range(200 - cut)])]
    samples = 128
    got = prints(spark, texts, samples)
    pairs = spark.createDataFrame([(got[i], got[i + 1], similarity(texts[i], texts[i + 1])) for i in range(0, 2 * count, 2)],
                                  "a string, b string, true double")
    errors = [r.near - r.true for r in pairs.select("true", weighted.likeness(F.col("a"), F.col("b"), samples).alias("near")).collect()]
    # One estimate has a standard error of at most 0.044, their mean one of 0.006.
    assert max(map(abs, errors)) < 0.18 and abs(sum(errors) / count) < 0.02


def test_equal_words_have_equal_fingerprints(spark):
    long = "word " * 5000 + " ".join(map(str, range(20000)))
    got = prints(spark, ["a b b", "b a\t\nb", "a b", None, "", " \n", "null", long, long, "é"])
    assert got[0] == got[1] != got[2] and got[3] == got[4] == got[5] != got[6]
    assert got[7] == got[8] and all(len(f) == 4 * weighted.SAMPLES for f in got.values())
    assert prints(spark, []) == {}
