"""Spelling variants against all pairs of small made-up vocabularies."""

import collections
import random
import re

from pyspark.sql import functions as F

from playrank.llm.spelling import count_words, group_variants, letter_runs
from tests.llm.rows import SCHEMA, documents, low


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def plain_variants(counts):
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        out[w] = (best if near and counts[best] >= 2 * n else None, n, len(near))
    root = lambda w: root(out[w][0]) if out[w][0] else w
    return {w: (form, root(w), n, near, counts[form] if form else None) for w, (form, n, near) in out.items()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(500)}
    words |= {"x" * n for n in (5, 6, 7, 40_000, 40_001)} | {"ab" * 50_000, "ab" * 50_000 + "b", "ab" * 49_999 + "ac", "日本語", "日本", "𝒳語"}
    counts = {w: 2 ** rng.randint(0, 8) for w in words}
    counts |= {"q" * k: 3 ** k for k in range(8, 30)}  # a long way to the root
    table = spark.createDataFrame([(w, n, "x", 0) for w, n in counts.items()], "word string, n long, key string, near int").repartition(3)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(table).collect()}
    assert found == plain_variants(counts)
    assert found["q" * 8][1] == "q" * 29
    assert group_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    rows = documents()
    rows.append((1, "Straße STRASSE naïve-naïve x×y ÀÉ àé", None, None, "x", 1))
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA)
    runs = docs.select(letter_runs(F.col("text")).alias("words"))
    every = collections.Counter(w for r in rows + rows[:5] for w in re.findall("[A-Za-zÀ-ÿ]+", low(r[1])))
    assert {r.word: r.n for r in count_words(runs, "words", 1, 1).collect()} == every
    assert {r.word: r.n for r in count_words(runs, "words").collect()} == {w: n for w, n in every.items() if n >= 3 and len(w) >= 5}
