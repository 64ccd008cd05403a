"""Memory that a task needs for the words of many texts."""

import tracemalloc

import pyarrow as pa

from playrank.llm import words


def test_hashing_many_texts_needs_little_memory(monkeypatch):
    monkeypatch.setattr(words, "_POWERS", {})
    batch = pa.record_batch({"text": [f"word{i} and some more of them " * 70 for i in range(3_000)]})
    tracemalloc.start()
    n = sum(len(words.hash_words(words.split_words(texts, words.NOT_BLANK))) for _, texts in words.slices([batch], "text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 3_000 * 70 * 6 and peak < 50_000_000
