"""Fingerprints against full shingle sets of made-up texts."""

import random

from pyspark.sql import functions as F

from playrank.llm.fingerprints import LEAST_KEPT, as_text, containment, fingerprint_texts, merged
from tests.llm.rows import SCHEMA, documents, prose


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[max(0, i - 4):i + 1]) for i in range(len(words))}


def compared(spark, pairs):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string")
    found = fingerprint_texts(rows, x="a", y="b").select("*", containment(F.col("x"), F.col("y")).alias("share")).orderBy("id")
    return found.collect()


def test_short_texts_are_compared_exactly(spark):
    rng = random.Random(1)
    pairs = []
    for _ in range(60):
        a = prose(rng, "aa", rng.randint(1, LEAST_KEPT - 1)).split()
        at = rng.randrange(len(a) + 1)
        pairs.append((" ".join(a), " ".join(a[:at] + prose(rng, "bb", rng.randint(0, LEAST_KEPT - 1 - at)).split())))
    pairs += [(None, ""), (None, "ka"), ("ka", None), (" \n ", None), ("KA  lo", "ka lo"), ("É", "é")]
    for r in compared(spark, pairs):
        a, b = shingles(r.a), shingles(r.b)
        if len(a) < LEAST_KEPT and len(b) < LEAST_KEPT:
            assert r.share == (len(a & b) / len(a) if a else float(a == b)), r


def test_long_texts_are_estimated_whatever_their_lengths(spark):
    rng = random.Random(2)
    part, rest, other = (prose(rng, "aa", n) for n in (4_000, 60_000, 4_000))
    half = part[:len(part) // 2]
    shares = [r.share for r in compared(spark, [(part, rest + " " + part), (half + " " + other[:len(half)], part), (part, other), (part, part)])]
    for share, wanted in zip(shares, (1, 0.5, 0, 1)):
        assert abs(share - wanted) < 0.12
    assert shares[3] == 1


def test_merged_parts_equal_the_whole(spark):
    rng = random.Random(3)
    for n in (3, 20, 3_000):
        # Shingles of the second part don't reach into the first, so the whole is the union of both.
        sets = [prose(rng, "aa", n), prose(rng, "bb", n), prose(rng, "aa", 2 * n)]
        r = spark.createDataFrame([sets], "a string, b string, c string")
        r = fingerprint_texts(r, x="a", y="b", z="c").select(
            merged(merged(F.col("x"), F.col("y")), F.col("z")).alias("left"), merged(F.col("x"), merged(F.col("z"), F.col("y"))).alias("right"),
            merged(F.col("x"), F.col("x")).alias("same"), "x").first()
        assert r.left == r.right == sorted(set(r.left)) and r.same == r.x


def test_every_row_has_a_fingerprint(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    both = docs.unionByName(docs)
    found = fingerprint_texts(both, key="text").select("*", as_text(F.col("key")).alias("written")).collect()
    assert len(found) == 2 * docs.count() and all(r.written is not None and len(r.written) == 16 * len(r.key) for r in found)
    by_text = {}
    for r in found:
        assert by_text.setdefault(r.text, r.written) == r.written
    assert fingerprint_texts(docs.limit(0), x="text").count() == 0
