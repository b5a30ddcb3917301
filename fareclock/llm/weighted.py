"""Fingerprints of texts whose agreement estimates how alike the texts are.

Consistent weighted sampling: each sample draws one word of a text with a chance
in proportion to its count, from random numbers that depend only on the word and
the sample. Two texts therefore agree in a sample as often as their generalised
Jaccard similarity says: the sum of the lesser counts of all words over the sum
of the greater ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
# Bits kept of each sample.
BITS = 16
_SPACE = "\t\n\x0b\x0c\r"


def _uniform(draw: Column, at: int, bits: int) -> Column:
    """A number between 0 and 1 from some bits of a hash."""
    part = F.shiftrightunsigned(draw, at).bitwiseAND(F.lit((1 << bits) - 1))
    return (part + F.lit(0.5)) * F.lit(2.0 ** -bits)


def _value(term: Column, log_weight: Column, sample: int) -> Column:
    """A term's value in a sample; the least value of a text is what the sample keeps.

    With r and c from Gamma(2, 1) and b from 0 to 1, the weight is rounded to
    steps of r on a log scale, shifted by b. Weights on the same step give equal
    values, and a value is below x with a chance in proportion to the weight.
    """
    one, two = F.xxhash64(term, F.lit(2 * sample)), F.xxhash64(term, F.lit(2 * sample + 1))
    r = -F.log(_uniform(one, 0, 21) * _uniform(one, 21, 21))
    c = -F.log(_uniform(two, 0, 32) * _uniform(two, 32, 32))
    b = _uniform(one, 42, 22)
    return c * F.exp(r * (b - 1 - F.floor(log_weight / r + b)))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """(*keys, fingerprint) for every distinct value of ``keys`` in ``texts``.

    The fingerprint has ``samples`` groups of four hexadecimal digits. Words are
    parted by white space (space and 0x09 to 0x0D) and weigh as often as they
    stand in the text. Null texts, empty ones and those without words all have the
    same fingerprint, unlike that of any other text. Rows with
    equal keys count as one text; keys may be null. An empty table gives an empty
    result, and other columns are ignored.

    Words are counted where the texts lie if ``texts`` is partitioned by some of
    the keys; otherwise Spark moves the counted words.
    """
    words = F.array_remove(F.split(F.translate(F.col(text).cast("string"), _SPACE, " " * 5), " "), "")
    terms = texts.select(*keys, F.explode_outer(words).alias("_word")).groupBy(*keys, F.xxhash64("_word").alias("_term")).agg(
        F.log(F.count("*")).alias("_weight"))
    least = terms.groupBy(*keys).agg(*[F.min(_value(F.col("_term"), F.col("_weight"), j)).alias(f"_{j}") for j in range(samples)])
    digits = [F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(f"_{j}"), 64 - BITS)), BITS // 4, "0") for j in range(samples)]
    return least.select(*keys, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(one: Column, two: Column, samples: int = SAMPLES) -> Column:
    """Share of samples in which two fingerprints agree, from 0 to 1."""
    width = BITS // 4
    same = [(F.substring(one, 1 + width * j, width) == F.substring(two, 1 + width * j, width)).cast("int") for j in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))
