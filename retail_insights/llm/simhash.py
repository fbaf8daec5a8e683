"""SimHash fingerprints of texts, and the search for fingerprints that differ in few bits.

Terms are runs of words in lower case; a term weighs as much as it occurs. Each term's 128-bit hash
votes on the bits of the fingerprint, and a bit is set where the votes for it outweigh those
against. Two vote counters share one 64-bit sum, so 64 sums collect all 128 votes in Spark's
generated code, without Python.

Odd rows: null and blank texts have no terms and get the fingerprint of zeros.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
LANES = 0x0000000100000001


def term_hashes(text: Column, words_per_term: int = 3) -> Column:
    """Hashes of all runs of ``words_per_term`` words; shorter texts are one term."""
    blanks = r"[\x20\x09-\x0D]+"
    words = F.split(F.regexp_replace(F.lower(text), "^" + blanks, ""), blanks)
    words = F.filter(words, lambda w: w != "") if words_per_term == 1 else words
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    terms = hashes
    for k in range(1, words_per_term):
        later = F.slice(hashes, k + 1, F.greatest(F.size(hashes) - k, F.lit(0)))
        terms = F.zip_with(F.slice(terms, 1, F.greatest(F.size(hashes) - k, F.lit(0))), later, lambda a, b: F.xxhash64(a, b))
    whole = F.array(F.xxhash64(F.array_join(words, " ")))
    return (
        F.when(F.coalesce(F.length(F.trim(F.regexp_replace(text, blanks, " "))), F.lit(0)) == 0, F.array().cast("array<long>"))
        .when(F.size(words) < words_per_term, whole)
        .otherwise(terms)
    )


def fingerprints(df: DataFrame, keys: list[str], text_col: str, words_per_term: int = 3) -> DataFrame:
    """``keys`` plus ``fp0`` and ``fp1``, the two halves of the fingerprint of ``text_col``.

    ``keys`` must tell rows apart. The votes of a text are added up before any shuffle, so a row
    of sums per text is all that moves, and nothing moves where ``df`` is partitioned by a key.
    """
    terms = df.select(*keys, F.explode_outer(term_hashes(F.col(text_col), words_per_term)).alias("_t0"))
    terms = terms.withColumn("_t1", F.when(F.col("_t0").isNotNull(), F.xxhash64("_t0")))
    sums = [
        F.sum(F.shiftrightunsigned(F.col(f"_t{half}"), j).bitwiseAND(F.lit(LANES))).alias(f"_s{half}_{j}")
        for half in (0, 1)
        for j in range(32)
    ]
    votes = terms.groupBy(*keys).agg(F.count("_t0").alias("_n"), *sums)

    def half_of(half: int) -> Column:
        bits = []
        for j in range(32):
            pair = F.col(f"_s{half}_{j}")
            for count, place in ((pair.bitwiseAND(F.lit(0xFFFFFFFF)), j), (F.shiftrightunsigned(pair, 32), j + 32)):
                value = F.lit(1 << place if place < 63 else -(1 << 63)).cast("long")
                bits.append(F.when(count * 2 > F.col("_n"), value).otherwise(F.lit(0).cast("long")))
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return votes.select(*keys, half_of(0).alias("fp0"), half_of(1).alias("fp1"))


def as_text(fp0: Column, fp1: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(fp0), 16, "0"), F.lpad(F.hex(fp1), 16, "0")))


def differing_bits(a0: Column, a1: Column, b0: Column, b1: Column) -> Column:
    return F.bit_count(a0.bitwiseXOR(b0)) + F.bit_count(a1.bitwiseXOR(b1))


def likeness(a0: Column, a1: Column, b0: Column, b1: Column) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about one half for unrelated texts."""
    return 1 - differing_bits(a0, a1, b0, b1) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, table: DataFrame, radius: int = 3, blocks: int | None = None) -> DataFrame:
    """All pairs of distinct fingerprints at most ``radius`` bits apart: ``q0, q1, fp0, fp1, distance``.

    Both inputs hold ``fp0`` and ``fp1``. The bits are cut into ``blocks`` 16-bit-aligned blocks; a
    pair within the radius differs in at most ``radius`` of them, so it agrees on all others. There
    is one permuted table for each choice of agreeing blocks, joined on exactly those bits, so no
    pair is missed. Equal fingerprints are searched once. Rows with a null half take no part.
    """
    blocks = blocks or (4 if radius < 4 else 8)
    if not 0 <= radius < blocks or BITS % (16 * blocks):
        raise ValueError("radius must be below blocks, and blocks be 1, 2, 4 or 8")
    width = BITS // blocks // 16

    def piece(first: int) -> Column:
        words = [
            F.shiftrightunsigned(F.col("fp0" if w < 4 else "fp1"), 16 * (w % 4)).bitwiseAND(F.lit(0xFFFF))
            for w in range(first * width, (first + 1) * width)
        ]
        return reduce(lambda a, b: F.shiftleft(a, 16).bitwiseOR(b) if width <= 4 else F.xxhash64(a, b), words)

    choices = list(combinations(range(blocks), blocks - radius))

    def keyed(df: DataFrame) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("choice"), F.xxhash64(*[piece(b) for b in c]).alias("key")) for i, c in enumerate(choices)]
        distinct = df.select("fp0", "fp1").dropna().distinct()
        return distinct.select("fp0", "fp1", F.explode(F.array(*keys)).alias("_k")).select("fp0", "fp1", "_k.*")

    left = keyed(queries).select(F.col("fp0").alias("q0"), F.col("fp1").alias("q1"), "choice", "key")
    distance = differing_bits(F.col("q0"), F.col("q1"), F.col("fp0"), F.col("fp1"))
    return (
        left.join(keyed(table), ["choice", "key"])
        .where((distance <= radius) & (distance > 0))
        .select("q0", "q1", "fp0", "fp1", distance.alias("distance"))
        .distinct()
    )
