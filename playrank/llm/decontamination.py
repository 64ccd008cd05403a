"""Find benchmark texts inside training documents with a stored positional index.

The index has one row per document: its distinct terms in order, and under
each term the positions where it stands. Benchmark phrases are then looked up
without reading any text again. For every window of a benchmark item, the
postings of its rarest terms, moved back by the term's place in the item, give
the only places where the window can begin; those places are intersected with
the postings of the other words. Documents never leave their partition, so a
phrase that a third of all documents share costs no more than any other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.llm.words import LETTERS_DIGITS, hash_words, list_array, slices, split_words
from playrank.session import work_folder

#: Consecutive words of an item that count as contamination when a document has them.
WINDOW_WORDS = 13
#: Words of a window that may differ in a proximity match.
MISSES = 1
#: Benchmark items are looked up in blocks of about this many bytes of text.
ITEM_BLOCK_BYTES = 32_000_000
#: Word comparisons done at once in a task.
COMPARE_AT_ONCE = 4_000_000
#: Documents are searched in pieces of about this many words.
WORDS_AT_ONCE = 250_000

INDEX_SCHEMA = "row long, n_words int, terms array<long>, counts array<int>, positions array<int>"
MATCH_SCHEMA = "row long, item_id string, exact boolean, item_word int, first_word int, n_words int"


def positional_index(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Index ``documents`` and store the index; returns it as read back.

    One row per document: ``row`` (unique), ``key``, ``n_words``, ``terms`` (hashes of its
    distinct words, ascending), ``counts`` and ``positions`` (from 0, grouped by term). A null or
    empty text has no words. Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
    """
    def index(batches):
        for batch, texts in slices(batches, "_text"):
            words = split_words(texts, LETTERS_DIGITS)
            hashes, first = hash_words(words).view(np.int64), words.first
            order = np.empty(len(hashes), np.int32)
            for a, b in zip(first[:-1], first[1:]):
                order[a:b] = np.argsort(hashes[a:b], kind="stable")
            terms = hashes[order + np.repeat(first[:-1], np.diff(first))]
            new = np.ones(len(terms), bool)
            new[1:] = terms[1:] != terms[:-1]
            new[first[:-1][first[:-1] < first[1:]]] = True
            heads = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(first).astype(np.int32)),
                list_array(terms[heads], np.searchsorted(heads, first)),
                list_array(np.diff(np.append(heads, len(terms))).astype(np.int32), np.searchsorted(heads, first)),
                list_array(order, first), batch.column(1),
            ], names=["row", "n_words", "terms", "counts", "positions", "key"])

    spark = documents.sparkSession
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("_text"))
    path = work_folder(spark, "positional_index")
    kind = documents.schema[key].dataType.simpleString()
    rows.mapInArrow(index, f"{INDEX_SCHEMA}, key {kind}").write.parquet(path)
    return spark.read.parquet(path)


class Phrases:
    """Benchmark items of one block, as term numbers: what a task needs to search an index for them."""

    def __init__(self, ids: list[str], texts: list[str], window: int, misses: int):
        words = split_words(pa.array(texts, pa.large_string()), LETTERS_DIGITS)
        self.terms, numbers = np.unique(hash_words(words).view(np.int64), return_inverse=True)
        self.ids, self.words, self.first = ids, numbers.astype(np.int32) + 1, words.first
        self.length = np.diff(words.first)
        self.window = np.minimum(window, self.length)
        self.misses = np.minimum(misses, np.maximum(self.window - 2, 0))

    def anchors(self, frequency: np.ndarray) -> np.ndarray:
        """Words of items (as places in ``words``) whose postings must be looked at.

        A match of a window lacks at most ``misses`` words, so it has one of its ``misses + 1`` rarest.
        """
        chosen = []
        for size, miss in {*zip(self.window.tolist(), self.misses.tolist())} - {(0, 0)}:
            items = np.flatnonzero((self.window == size) & (self.misses == miss))
            begins = np.concatenate([np.arange(self.first[i], self.first[i + 1] - size + 1) for i in items])
            places = begins[:, None] + np.arange(size)
            rarest = np.argsort(frequency[self.words[places]], axis=1, kind="stable")[:, :miss + 1]
            chosen.append(np.take_along_axis(places, rarest, axis=1).ravel())
        return np.unique(np.concatenate(chosen)) if chosen else np.zeros(0, np.int64)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def _pieces(batch: pa.RecordBatch, limit: int = WORDS_AT_ONCE):
    """Cut an index batch so that each piece holds about ``limit`` words; a longer document is a piece of its own."""
    ends = np.cumsum(batch.column("n_words").to_numpy(), dtype=np.int64)
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        to = max(int(np.searchsorted(ends, before + limit, side="right")), at + 1)
        yield batch.slice(at, to - at)
        at = to


def _search(batch: pa.RecordBatch, phrases: Phrases):
    """Matches of ``phrases`` in the documents of one index batch."""
    n_words = batch.column("n_words").to_numpy()
    gap = int(phrases.misses.max(initial=0)) + 1
    base = np.cumsum(n_words + gap) - n_words  # a place before the first text and between texts holds no word
    at_end = int(base[-1] + n_words[-1]) + int(phrases.length.max(initial=0)) + 1
    terms, counts, positions = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts", "positions"))
    number = np.minimum(np.searchsorted(phrases.terms, terms), len(phrases.terms) - 1)
    number = np.where(phrases.terms[number] == terms, number + 1, 0).astype(np.int32)
    posting_term = np.repeat(number, counts)
    posting_at = positions + np.repeat(base, n_words)
    known = posting_term > 0
    posting_term, posting_at = posting_term[known], posting_at[known]
    held = np.zeros(at_end, np.int32)
    held[posting_at] = posting_term

    frequency = np.bincount(posting_term, minlength=len(phrases.terms) + 1)
    anchors = phrases.anchors(frequency)
    anchors = anchors[frequency[phrases.words[anchors]] > 0]
    wanted = np.zeros(len(phrases.terms) + 1, bool)
    wanted[phrases.words[anchors]] = True
    few = wanted[posting_term]
    posting_term, posting_at = posting_term[few], posting_at[few]
    order = np.argsort(posting_term, kind="stable")
    posting_term, posting_at = posting_term[order], posting_at[order]
    item_of = np.searchsorted(phrases.first, anchors, side="right") - 1
    low = np.searchsorted(posting_term, phrases.words[anchors])
    many = frequency[phrases.words[anchors]]
    work = np.cumsum(many * phrases.length[item_of])
    cuts = np.searchsorted(work, np.arange(0, work[-1] if len(work) else 0, COMPARE_AT_ONCE))
    seen = []
    for a, b in zip(cuts, np.append(cuts[1:], len(anchors))):
        if a == b:
            continue
        item = np.repeat(item_of[a:b], many[a:b])
        begin = posting_at[_ranges(low[a:b], many[a:b])] - np.repeat(anchors[a:b] - phrases.first[item_of[a:b]], many[a:b])
        item, begin = np.unique(np.stack([item, begin]), axis=1) if len(item) else (item, begin)
        size = phrases.length[item]
        place = _ranges(np.zeros_like(begin), size)
        at = np.repeat(begin, size) + place
        same = (held[np.clip(at, 0, at_end - 1)] == phrases.words[np.repeat(phrases.first[item], size) + place]) & (at >= 0)
        sums = np.concatenate([[0], np.cumsum(same)])
        window = np.repeat(phrases.window[item], size)
        starts = np.flatnonzero(place + window <= np.repeat(size, size))
        window = window[starts]
        missing = window - (sums[starts + window] - sums[starts])
        which = np.repeat(np.arange(len(item)), size)[starts]
        for exact in (True, False):
            ok = missing == 0 if exact else (missing > 0) & (missing <= phrases.misses[item[which]])
            s, w, k = starts[ok], window[ok], which[ok]
            if not len(s):
                continue
            new = np.ones(len(s), bool)  # windows that follow each other in one place are one match
            new[1:] = (np.diff(s) > 1) | (np.diff(k) > 0)
            heads = np.flatnonzero(new)
            tails = np.append(heads[1:], len(s)) - 1
            seen.append(np.stack([item[k[heads]], place[s[heads]], at[s[heads]], s[tails] + w[tails] - s[heads], np.full(len(heads), exact)]))
    if not seen:
        return None
    item, item_word, at, length, exact = np.unique(np.concatenate(seen, axis=1), axis=1)
    doc = np.searchsorted(base, at, side="right") - 1
    inside = (doc >= 0) & (at + length <= base[doc] + n_words[doc] + gap)
    item, item_word, at, length, exact, doc = (x[inside] for x in (item, item_word, at, length, exact, doc))
    return pa.RecordBatch.from_arrays([
        batch.column("row").take(pa.array(doc)), pa.array([phrases.ids[i] for i in item], pa.string()), pa.array(exact > 0),
        pa.array(item_word.astype(np.int32)), pa.array((at - base[doc]).astype(np.int32)), pa.array(length.astype(np.int32)),
    ], names=["row", "item_id", "exact", "item_word", "first_word", "n_words"])


def find_phrases(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, misses: int = MISSES,
                 text: str = "text", key: str = "item_id", block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """Places where documents of ``index`` hold ``window`` consecutive words of an item.

    One row per place: ``row`` of the index, ``item_id`` as text, ``exact`` (false: up to
    ``misses`` words of each window differ), ``item_word`` and ``first_word`` (where the match
    begins in the item and the document, from 0) and ``n_words``. An item of fewer words is one
    window; items without words match nothing. Items go to the tasks in blocks of bounded size,
    so any number of them can be searched.
    """
    spark = index.sparkSession
    items = items.select(F.col(key).cast("string").alias("id"), F.col(text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(total // block_bytes)
    found = None
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        rows = part.collect()
        shared = spark.sparkContext.broadcast(([r.id for r in rows], [r.text for r in rows]))

        def search(batches, shared=shared):
            phrases = Phrases(*shared.value, window, misses)
            for piece in (p for batch in batches for p in _pieces(batch)):
                if len(phrases.terms) and (out := _search(piece, phrases)) is not None:
                    yield out

        out = index.select("row", "n_words", "terms", "counts", "positions").mapInArrow(search, MATCH_SCHEMA)
        found = out if found is None else found.unionByName(out)
    return found


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, share_percent: int = 5,
                  text: str = "text", key: str = "doc_id") -> DataFrame:
    """How much of each document stands in benchmark items.

    One row per document: ``key``, ``n_words``, ``n_hit`` (words inside an exact window), ``n_near``
    (windows' words that match but for a word or so), ``items`` (ids with exact windows, as text, in
    order) and ``contaminated`` (``n_hit`` is above 0 and at least ``share_percent`` % of the words).
    Repeated documents are judged one by one; a null text has no words and is clean; an item without
    an id marks words but is not listed.
    """
    index = positional_index(documents, text, key)
    found = find_phrases(index, items, window)

    def covered(exact: bool):
        spans = F.array_sort(F.collect_set(F.when(F.col("exact") == exact, F.struct("first_word", (F.col("first_word") + F.col("n_words")).alias("end")))))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(spans, zero, lambda a, s: F.struct(
            F.greatest(a.end, s.end).alias("end"),
            (a.words + F.greatest(F.lit(0), s.end - F.greatest(a.end, s.first_word))).alias("words")), lambda a: a.words)

    hits = found.groupBy("row").agg(
        covered(True).alias("n_hit"), covered(False).alias("n_near"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return index.select("row", "key", "n_words").join(hits, "row", "left").select(
        F.col("key").alias(key), F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * share_percent)).alias("contaminated"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its words, the words that benchmark items cover, and whether it is contaminated."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    found = contamination(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near")
