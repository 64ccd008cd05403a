"""Group the spelling variants of a corpus under the spelling that is used most.

Letters are hashed to a few symbols, which turns words into reduced words over a
small alphabet. Words that differ by one edit have reduced words that are equal or
differ by one edit too. So every reduced word's neighbourhood is written out in full,
looked up among the reduced words of the vocabulary, and what is found is checked
on the words themselves.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.llm.columns import lower_ascii
from playrank.llm.words import mix
from playrank.session import work_folder

#: Symbols that letters are hashed to. More of them mean longer neighbourhoods and fewer wrong candidates.
SYMBOLS = 8
#: Bits per word of the filter that keeps neighbours no word has from being shuffled, and the most bits it may have (64 MB).
#: Beyond that, more of them are shuffled and the join leaves them out.
FILTER_BITS, FILTER_LIMIT = 32, 1 << 29
#: Letters whose neighbourhoods are written at once.
LETTERS_AT_ONCE = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_VALUES = np.random.default_rng(11).integers(1, 2**63, SYMBOLS, dtype=np.uint64)


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in ``text``, A-Z in lower case; none for a null text."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0)), F.array().cast("array<string>"))


def count_words(runs: DataFrame, column: str, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n`` of the words in the arrays of ``column`` that have ``min_letters`` letters and occur ``min_count`` times."""
    long = F.filter(column, lambda w: F.length(w) >= min_letters)
    return runs.select(F.explode(long).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class _Reduced:
    """The reduced words of some words as polynomials: a word is the sum of its symbols' values times powers of a base."""

    def __init__(self, words: pa.Array):
        self.length = pc.utf8_length(words).to_numpy().astype(np.int64)
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.word = np.repeat(np.arange(len(words)), self.length)
        self.first = np.cumsum(self.length) - self.length
        self.place = np.arange(len(letters)) - self.first[self.word]
        self.symbol = (mix(letters.astype(np.uint64) + np.uint64(1)) % np.uint64(SYMBOLS)).astype(np.int64)
        powers = np.full(int(self.length.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.power = np.multiply.accumulate(powers)[self.place]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[self.symbol] * self.power, dtype=np.uint64)])
        self.before = sums[:-1] - sums[self.first[self.word]]  # of the letters before each letter
        self.whole = sums[self.first + self.length] - sums[self.first]

    def neighbourhood(self):
        """Every reduced word that is one edit or none away, each once, in pieces of (number of the word, key)."""
        yield np.arange(len(self.whole)), self.whole
        previous = np.where(self.place > 0, np.roll(self.symbol, 1), -1)
        following = np.where(self.place + 1 < self.length[self.word], np.roll(self.symbol, -1), -1)
        for a in range(0, len(self.word), LETTERS_AT_ONCE):
            at = slice(a, a + LETTERS_AT_ONCE)
            word, symbol, power, before = self.word[at], self.symbol[at], self.power[at], self.before[at]
            whole, own = self.whole[word], _VALUES[symbol] * power
            gone = symbol != previous[at]  # equal neighbours leave the same word behind
            yield word[gone], (before + (whole - before - own) * _INVERSE)[gone]
            for s in range(SYMBOLS):
                other = symbol != s
                yield word[other], (whole - own + _VALUES[s] * power)[other]
                # Before an equal symbol, an insertion gives what one after it gives.
                yield word[other], (before + _VALUES[s] * power + (whole - before) * _BASE)[other]
                last = following[at] == -1
                yield word[last], (whole + _VALUES[s] * power * _BASE)[last]


def _pieces(batches):
    """Slices of batches with a bounded number of letters; a longer single word is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.utf8_length(batch.column("word")).to_numpy().astype(np.int64))
        at = 0
        while at < len(ends):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + LETTERS_AT_ONCE, side="right")))
            yield batch.slice(at, to - at)
            at = to


def _keys(vocabulary: DataFrame) -> DataFrame:
    """``id, key, word, n``: a number for each word, and the hash of its reduced word."""
    def reduce(batches):
        for batch in _pieces(batches):
            yield pa.RecordBatch.from_arrays([pa.array(mix(_Reduced(batch.column("word")).whole).view(np.int64)), *batch.columns], names=["key", "word", "n"])

    keyed = vocabulary.select("word", "n").mapInArrow(reduce, "key long, word string, n long")
    return keyed.select(F.monotonically_increasing_id().alias("id"), "*")


def _filter(keyed: DataFrame, words: int) -> tuple[int, np.ndarray]:
    """A set of bits that holds one for every key, as (how far to shift a key for its bit, bits in 64-bit numbers)."""
    size = max(12, min(FILTER_LIMIT, FILTER_BITS * words).bit_length())
    bit = F.shiftrightunsigned("key", 64 - size)
    one = F.expr("array(" + ",".join(f"shiftleft(1L, {i})" for i in range(64)) + ")")
    rows = keyed.select((bit / 64).cast("int").alias("at"), F.get(one, (bit % 64).cast("int")).alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (size - 6), np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return 64 - size, bits.view(np.uint64)


def _one_edit(a: Column, b: Column) -> Column:
    """Whether different words are one inserted, deleted or replaced letter apart."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(30))])
    same = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= F.least(F.length(a), F.length(b))) & (F.left(a, at + step) == F.left(b, at + step)), at + step).otherwise(at))
    # What follows the first difference; the shorter word lacks that letter.
    rest = lambda w, v: F.substring(w, same + F.when(F.length(w) >= F.length(v), 2).otherwise(1), F.length(w))
    # levenshtein takes time with the square of the length.
    long = F.greatest(F.length(a), F.length(b)) > 64
    near = (F.abs(F.length(a) - F.length(b)) <= 1) & (rest(a, b) == rest(b, a))
    return F.when(long, near).otherwise(F.levenshtein(a, b, 1) == 1)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of words that differ by one inserted, deleted or replaced letter, from both sides.

    ``vocabulary`` has ``word`` and ``n``, each word once.
    """
    spark = vocabulary.sparkSession
    path = work_folder(spark, "reduced_words")
    _keys(vocabulary).write.parquet(path)
    keyed = spark.read.parquet(path)
    shared = spark.sparkContext.broadcast(_filter(keyed, keyed.count()))

    def neighbours(batches):
        shift, bits = shared.value
        for batch in _pieces(batches):
            for number, key in _Reduced(batch.column("word")).neighbourhood():
                key = mix(key)
                bit = key >> np.uint64(shift)
                held = np.flatnonzero((bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1))
                yield pa.RecordBatch.from_arrays([pa.array(key[held].view(np.int64)), batch.column("id").take(pa.array(number[held]))], names=["key", "id"])

    # A neighbourhood has several rows for every letter of its word, so they carry the word's number.
    around = keyed.select("id", "word").mapInArrow(neighbours, "key long, id long")
    other = keyed.select("key", F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = around.join(other, "key").where("id != near_id").join(keyed.drop("key"), "id")
    return found.where(_one_edit(F.col("word"), F.col("near"))).select("word", "n", "near", "near_n")


def group_variants(vocabulary: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``vocabulary`` (``word``, ``n``, each word once).

    ``n_near`` counts the words one edit away. The most frequent of them (ties: the first in code
    point order) is the word's ``form`` if it occurs at least ``times`` as often; ``times`` is above 1. ``root`` is where
    following forms ends, the word itself if it has none.
    """
    spark = vocabulary.sparkSession
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("near")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    clear = -F.col("best.minus") >= F.col("n") * times
    path = work_folder(spark, "word_forms")
    vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(clear, F.col("best.near")).alias("form"), F.when(clear, -F.col("best.minus")).alias("form_n")).write.parquet(path)
    forms = spark.read.parquet(path)

    # Every step doubles the number of forms followed. Counts double along the way, so few steps do.
    ways = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        path = work_folder(spark, "word_roots")
        ways.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(path)
        ways = spark.read.parquet(path)
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return forms.join(ways.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
