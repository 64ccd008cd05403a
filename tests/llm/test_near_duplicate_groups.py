"""Comparison within large groups of near copies."""

import numpy as np
from pyspark.sql import functions as F

from playrank.llm import near_duplicates as near
from playrank.llm.components import smallest_reachable


def test_common_tokens_of_pairs():
    rng = np.random.default_rng(5)
    signature = rng.integers(0, 4, (300, near.SIGNATURE)).astype(np.uint16)
    i, j = np.triu_indices(300, 1)
    for few in (slice(None), slice(None, None, 97)):
        expected = (signature[i[few]] == signature[j[few]]).sum(axis=1)
        assert np.array_equal(near._same_tokens(signature, i[few], j[few]), expected)


def test_a_group_is_joined_by_as_few_links_as_it_needs(spark):
    # Made-up texts: 40 near copies of one text and 40 of another, each with one word of its own.
    words = [" ".join(f"{group}{k}" for k in range(60)) for group in "ab"]
    texts = spark.createDataFrame([(i, f"{words[i % 2]} own{i}") for i in range(80)], "doc_id long, text string")
    rows = near.profiles(texts, 2).join(texts.withColumnRenamed("doc_id", "key"), "key")
    parts = rows.select("*", F.lit(1).cast("long").alias("node"), F.lit(0).alias("side"), F.xxhash64("key").alias("component"))
    links = near._resolve(parts, "a long, b long", 2, 80).collect()
    assert len(links) == 78
    found = smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.vertex: r.component for r in found} == {i: i % 2 for i in range(80)}


def test_a_large_group_is_compared_once_and_not_in_every_tree(spark, monkeypatch):
    # Made-up texts: 300 near copies of one text, each with one word of its own.
    text = " ".join(f"w{k}" for k in range(60))
    texts = spark.createDataFrame([(i, f"{text} own{i}") for i in range(300)], "doc_id long, text string")
    monkeypatch.setattr(near, "SMALL_NODE", 32)
    monkeypatch.setattr(near, "BLOCK", 64)
    compared, candidates = [], near._candidates
    monkeypatch.setattr(near, "_candidates", lambda leaves, *rest: compared.append(leaves.count()) or candidates(leaves, *rest))
    found = near.near_duplicates(texts, 2).collect()
    assert {(r.doc_id, r.component) for r in found} == {(i, 0) for i in range(300)}
    assert sum(compared) < 10 * 300
