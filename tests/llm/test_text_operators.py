"""Text operators against brute force on small made-up rows, empty tables and odd values."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playrank.llm.components import smallest_reachable
from playrank.llm.decontamination import Phrases, _pieces, _search, contamination, find_phrases, positional_index
from playrank.llm.language import fit_languages, identify_language, suffix_automaton
from playrank.llm.language_model import score_texts
from playrank.llm.license_notices import find_notices
from playrank.llm.line_dedup import remove_repeated_passages
from playrank.llm.near_duplicates import near_duplicates
from playrank.llm.preferences import format_preferences
from playrank.llm.url_filter import judge_urls, segment
from playrank.llm.vector_search import top_products
from tests.llm.rows import SCHEMA, documents, low, prose, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = b"abcabdabca"
    edges = suffix_automaton(text)

    def accepts(part):
        state = 0
        for c in part:
            if c not in edges[state]:
                return False
            state = edges[state][c]
        return True

    assert all(accepts(text[i:j]) for i in range(10) for j in range(i, 11))
    assert not any(accepts(p) for p in (b"aa", b"abcabc", b"dd", b"x"))


def test_languages(docs, none):
    learned = docs.where("doc_id % 2 = 0")
    found = identify_language(docs, fit_languages(learned)).collect()
    assert all(r.lang_pred == r.lang for r in found if r.lang)
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in identify_language(docs, fit_languages(none)).collect()} == {"und"}
    assert identify_language(none, fit_languages(docs)).count() == 0


def test_near_duplicates_equal_all_pairs(docs, none):
    sets = {r.doc_id: {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if (w := words(r.text)) else set() for r in docs.collect()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    found = {r.doc_id: (r.n_shingles, r.component) for r in near_duplicates(docs, shingle_words=2).collect()}
    assert found == {k: (len(s), group[k]) for k, s in sets.items()}
    assert near_duplicates(none).count() == 0


def test_a_language_made_of_copies_is_learned(spark):
    rng = random.Random(9)
    for _ in range(3):
        copied = prose(rng, "bb", 50)
        rows = [(copied, "bb")] * 3_000 + [(prose(rng, "aa", 50), "aa") for _ in range(500)]
        models = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
        asked = spark.createDataFrame([(prose(rng, "bb", 50),), (prose(rng, "aa", 50),)], "text string")
        assert [r.lang_pred for r in identify_language(asked, models).collect()] == ["bb", "aa"]


def _linked_groups(rows, size=2):
    """The smallest id that each row's links lead to, by comparing all pairs; rows that share an id count as linked."""
    sets = [(k, frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if (w := words(t)) else frozenset()) for k, t in rows]
    distinct = list(dict.fromkeys(sets))
    group = {k: k for k, _ in sets}
    find = lambda k: k if group[k] == k else find(group[k])
    for x, (a, s) in enumerate(distinct):
        for b, t in distinct[:x]:
            if s and t and 100 * len(s & t) >= 80 * len(s | t) and find(a) != find(b):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    return collections.Counter((k, len(s), find(k) if s else k) for k, s in sets)


def test_large_groups_and_repeated_ids_equal_all_pairs(spark, monkeypatch):
    from playrank.llm import near_duplicates as module
    monkeypatch.setattr(module, "SMALL_NODE", 8)
    monkeypatch.setattr(module, "BLOCK", 16)
    rng = random.Random(8)
    base, rows = prose(rng, "aa", 60).split(), []
    for i in range(150):  # copies that drift apart, so that some are linked only through others
        copy = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 3, 4, 12])):
            copy[rng.randrange(60)] = prose(rng, "bb", 1)
        rows.append((i, " ".join(copy)))
    rows += [(500 + i, " ".join(base[:30]) + f" {i} " + prose(rng, "bb", 30)) for i in range(40)]  # alike, but not enough
    near = prose(rng, "aa", 40)
    rows += [(900, near), (901, near + " ka"), (900, prose(rng, "bb", 40)), (900, rows[0][1] + " lo"), (905, near), (905, near)]
    # The same number of shingles under one id: both texts have copies of their own.
    one, two = prose(rng, "bb", 30), prose(rng, "bb", 30)
    rows += [(950, one), (950, two), (951, one + " x"), (952, two + " x")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), shingle_words=2).collect()
    assert collections.Counter(map(tuple, found)) == _linked_groups(rows)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.vertex: r.component for r in smallest_reachable(links).collect()} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_repeated_passages_stay_once(docs, none):
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert after.keys() == before.keys() and after[0].text == before[0]
    lines = lambda texts: {x for t in texts if t for x in t.split("\n")}
    assert lines(before.values()) == lines(r.text for r in after.values()) | {""}
    held = collections.Counter(x for r in after.values() if r.text for x in set(r.text.split("\n")) if len(x.split()) >= 50)
    assert max(held.values(), default=1) == 1
    passage = before[0].split("\n")[-4:]
    assert [k for k, r in after.items() if r.text and "\n".join(passage) in r.text] == [0]
    assert all(r.text == before[k] for k, r in after.items() if r.n_removed == 0)
    assert remove_repeated_passages(none).count() == 0


def test_only_lines_that_stand_together_elsewhere_are_a_passage(spark):
    rng = random.Random(3)
    pool = [prose(rng, "aa", n) for n in (3, 8, 12, 20, 26, 60)] + ["", " "]
    source = [rng.choice(pool) for _ in range(60)]
    texts = [source, [prose(rng, "aa", 20) for _ in range(6)]]
    texts += [[prose(rng, "bb", 9), *source[(at := rng.randrange(50)):at + rng.randint(2, 12)], prose(rng, "bb", 9)] for _ in range(20)]
    texts += [rng.sample(texts[1], 6), [pool[2]] * 30]
    rows = [(i, "\n".join(t)) for i, t in enumerate(texts)]
    gone, earlier = collections.defaultdict(set), {}
    for i, t in enumerate(texts):
        for a in range(len(t)):
            for b in range(a + 1, len(t) + 1):
                if len(words(" ".join(t[a:b]))) >= 50:
                    doc, line = earlier.setdefault(tuple(t[a:b]), (i, a))
                    if doc < i or line + b - a <= a:
                        gone[i] |= set(range(a, b))
    filled = lambda lines: [x for x in lines if x.strip()]
    found = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, t in enumerate(texts):
        assert filled(found[i].split("\n")) == filled(x for k, x in enumerate(t) if k not in gone[i])
    assert found[22] == rows[22][1] and any(gone.values())


def test_scores_and_counts(docs, none):
    train = F.col("doc_id") % 4 != 0
    rows = docs.select("doc_id", "text").collect()
    tokens = {r.doc_id: [*words(r.text), None] for r in rows}
    count = collections.Counter(t for k, ts in tokens.items() if k % 4 for t in ts)
    total = sum(count.values())
    for r in score_texts(docs, train).collect():
        ts = tokens[r.doc_id]
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (len(count) + 1))) for t in ts)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ts), sum(count[t] > 0 for t in ts), total)
        assert r.base_score == pytest.approx(base) and r.score <= 1e-6
    assert {r.score for r in score_texts(docs, F.lit(False)).collect()} == {0.0}
    assert score_texts(none, F.lit(True)).count() == 0


def test_benchmark_overlap(spark, docs, none):
    long = next(r.text for r in docs.collect() if r.doc_id == 0)
    ws = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(long))
    near = [*ws[40:46], "other", *ws[47:60]]
    items = spark.createDataFrame([(1, " ".join(ws[5:25])), (2, "ka lo"), (3, None), (4, "!!"), (5, " ".join(near)), (None, "é")], "item_id int, text string")
    found = {r.doc_id: r for r in contamination(docs, items).collect()}
    assert len(found) == docs.count()
    for r in docs.collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(r.text))
        hit = set()
        for item in items.collect():
            v = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(item.text))
            n = min(13, len(v))
            for s in range(len(v) - n + 1) if n else []:
                hit |= {j for i in range(len(w) - n + 1) if w[i:i + n] == v[s:s + n] for j in range(i, i + n)}
        assert (found[r.doc_id].n_words, found[r.doc_id].n_hit) == (len(w), len(hit))
    places = find_phrases(positional_index(docs), items).where("item_id = '5' and not exact")
    assert not places.isEmpty()
    blocks = find_phrases(positional_index(docs), items, block_bytes=100)
    assert sorted(map(str, blocks.drop("row").collect())) == sorted(map(str, find_phrases(positional_index(docs), items).drop("row").collect()))
    assert contamination(none, items).count() == 0 and contamination(docs, items.limit(0)).where("n_hit > 0").isEmpty()


def test_license_notices(spark, none):
    rows = [(1, "a b c " * 30 + "Released under the MIT License. " + "d e " * 9), (2, "released under the mit"), (3, None), (4, ""), (5, "x licensed under CC BY-NC 4.0")]
    found = find_notices(spark.createDataFrame(rows, "id int, text string")).collect()
    assert {r.id: sorted({n.license for n in r.notices}) for r in found} == {1: ["MIT"], 2: [], 3: [], 4: [], 5: ["CC-BY-NC-4.0"]}
    assert find_notices(none).count() == 0


def test_license_notices_in_other_wordings(spark):
    header = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3 of the License"
    rows = [("Licensed under the MIT License", ["MIT"]), ("This text is licensed under CC BY 4.0.", ["CC-BY-4.0"]), ("distributed under the Apache License, Version 2.0", ["Apache-2.0"]),
            ("Creative Commons Attribution-ShareAlike 4.0 International License", ["CC-BY-SA-4.0"]), (header.format(""), ["GPL-3.0"]), (header.format("Lesser "), ["LGPL-3.0"]),
            ("licensed under the GNU General Public License, version 2", ["GPL-2.0"]), ("licensed under the Other License", []), ("a license to print money", [])]
    found = find_notices(spark.createDataFrame([(t,) for t, _ in rows], "text string")).collect()
    assert {r.text: sorted({n.license for n in r.notices}) for r in found} == dict(rows)


def test_top_products_equal_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (400, 6)).astype(float)
    vectors[100:250] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0] * 5 + [None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = {(r.query_id, r.rank, r.id, r.score) for r in top_products(table, F.col("id") % 20 == 0, block=120).collect()}
    expected = set()
    for q in range(0, 400, 20):
        best = sorted((-float(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert found == expected
    assert top_products(table.limit(0), F.lit(True)).count() == 0


def test_urls(spark):
    assert segment("freebets", {"free": 1.0, "bets": 1.0, "be": 3.0}, 9.0) == ["free", "bets"]
    # Addresses made up for the test.
    urls = ["http://A.Example.net/en/1", "http://a.example.net/de/1?x", "http://x.org/fr/", "http://notexample.net", "https://example.com/de/#a", None, "no scheme", "http://freecasino.example.com/"]
    urls += ["http://free-casino.example.com/"] * 30 + ["http://garden.example.com/flowers"] * 60
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string").repartition(1)).collect()
    by_url = {r.url: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert by_url[urls[0]] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert by_url[urls[1]] == ("a.example.net", "/de/1", "net/", "block")
    assert by_url[urls[2]] == ("x.org", "/fr/", "org/fr/", "allow")
    assert by_url[urls[4]] == ("example.com", "/de/", "example.com/de/", "block")
    assert by_url[None] == by_url["no scheme"] == ("", "", None, "allow")
    assert by_url[urls[7]][3] == by_url[urls[8]][3] == "block" and by_url[urls[-1]][3] == "allow"


def test_rare_words_count_in_addresses(spark):
    # Made-up addresses; the last ones are marked by words that few others hold.
    names = ["http://news.test/a/b", "http://shop.test/a/c"] * 20 + [f"http://pills.test/zebra/{i}" for i in range(4)]
    urls = spark.createDataFrame([(u,) for u in [*names, "http://other.test/zebra", "http://zebrapills.test/", "http://quietzebra.test/quiet", None]], "url string")
    found = [{r.url: r for r in judge_urls(urls, rules=(), vocabulary=v).collect()} for v in (3, 100_000)]
    assert found[0].keys() == found[1].keys()
    for u, r in found[0].items():
        assert r.verdict == found[1][u].verdict and r.score == pytest.approx(found[1][u].score)
    assert found[0]["http://pills.test/zebra/0"].verdict == "block"


def test_preferences(spark):
    # Chat turns made up for the test.
    hello, good, bad = ("user", "hi <|end|>"), ("assistant", "good"), ("assistant", "bad")
    rows = [(1, [hello, good], [hello, bad]), (2, [hello], [hello, bad]), (3, None, [bad]), (4, [hello, good], [hello, good])]
    turns = "array<struct<role:string,text:string>>"
    found = {r.prompt_id: r for r in format_preferences(spark.createDataFrame(rows, f"prompt_id int, chosen {turns}, rejected {turns}")).collect()}
    one = found[1]
    assert one.prompt == "<|user|>\nhi < |end|><|end|>\n" and one.n_shared == 1 and one.usable
    assert [one.chosen[s.begin:s.end] for s in one.chosen_learned] == ["good<|end|>\n"]
    assert [one.rejected[s.begin:s.end] for s in one.rejected_learned] == ["bad<|end|>\n"]
    assert [found[i].usable for i in (2, 3, 4)] == [False] * 3 and found[4].chosen == "" and found[3].prompt == ""


def test_an_index_searched_in_pieces_gives_the_same_matches(spark):
    rng = random.Random(21)
    phrase = prose(rng, "aa", 20)
    docs = [(i, f"{prose(rng, 'bb', rng.choice([0, 5, 40, 400]))} {phrase if i % 3 else ''}") for i in range(60)]
    index = positional_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    batch = index.select("row", "n_words", "terms", "counts", "positions").toArrow().combine_chunks().to_batches()[0]
    phrases = Phrases(["1"], [phrase], 13, 1)
    whole = _search(batch, phrases).to_pylist()
    for limit in (1, 100, 1_000):
        pieces = list(_pieces(batch, limit))
        assert sum(map(len, pieces)) == len(batch) and all(len(p) == 1 or sum(p.column("n_words").to_pylist()) <= limit for p in pieces)
        found = [m for p in pieces if (out := _search(p, phrases)) is not None for m in out.to_pylist()]
        assert len(found) == 40 and sorted(found, key=str) == sorted(whole, key=str)
