"""Name the language of a text by how few phrases of labelled text it takes to write it.

A suffix automaton per language accepts exactly the substrings of that
language's reference text. A word is cut greedily into the longest phrases the
automaton accepts; familiar text needs few. The phrase count times the cost of
pointing into the reference is the text's length in bits under that language,
and the shortest wins.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from playrank.llm.words import LETTERS, hash_words, slices, split_words

#: Letters (bytes) of labelled text per language that the automaton is built from.
REFERENCE_LETTERS = 30_000
#: Labelled texts per language that the reference is drawn from.
REFERENCE_TEXTS = 200
UNKNOWN = "und"

MODEL_SCHEMA = "lang string, symbols binary, next binary, states int, letters int"


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths from state 0 are the substrings of ``text``."""
    edges, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new, at = len(edges), last
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = edges[at][symbol]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(edges)
                edges.append(dict(edges[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = link[new] = copy
                while at >= 0 and edges[at].get(symbol) == to:
                    edges[at][symbol] = copy
                    at = link[at]
        last = new
    return edges


def _fit(lang: str, texts: pa.Array, letters: int) -> pa.RecordBatch:
    """The automaton of one language as a table: ``next[state * symbols + symbol]``, 0 where no phrase goes on."""
    words = split_words(texts, LETTERS)
    kept = np.searchsorted(np.cumsum(words.end - words.start + 1), letters, side="right") + 1
    reference = b" " + b" ".join(words.data[a:b].tobytes() for a, b in zip(words.start[:kept], words.end[:kept])) + b" "
    edges = suffix_automaton(reference)
    used = sorted(set(reference))
    symbols = np.zeros(256, np.uint8)
    symbols[used] = np.arange(1, len(used) + 1)
    table = np.zeros((len(edges), len(used) + 1), np.int32)
    for state, out in enumerate(edges):
        for symbol, to in out.items():
            table[state, symbols[symbol]] = to
    return pa.RecordBatch.from_arrays([
        pa.array([lang]), pa.array([symbols.tobytes()], pa.binary()), pa.array([table.tobytes()], pa.binary()),
        pa.array([len(edges)], pa.int32()), pa.array([len(reference)], pa.int32())], names=["lang", "symbols", "next", "states", "letters"])


def fit_languages(labelled: DataFrame, letters: int = REFERENCE_LETTERS, texts: int = REFERENCE_TEXTS,
                  text: str = "text", label: str = "lang") -> DataFrame:
    """One automaton per value of ``label``, from about ``texts`` whole texts and at most ``letters`` bytes of their words.

    Rows without a label or a text teach nothing, and copies of a text no more than one of them. Texts are chosen by
    their hash, so the same rows give the same automata however they are partitioned.
    """
    rows = labelled.select(F.col(label).cast("string").alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("turn")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("turn").alias("n"))
    # One short row per language goes to every task. A share of the hash range that holds about as many texts as wanted; twice as many, so that few texts aren't too few.
    share = F.least(F.lit(1.0), F.lit(2.0 * texts) / F.col("n"))
    sample = rows.join(F.broadcast(counts), "lang").where(F.abs(F.col("turn") / F.lit(2.0**63)) <= share).dropDuplicates(["lang", "turn"])

    def fit(key, table):
        table = table.sort_by("turn").slice(0, texts)
        text = table.column("text").combine_chunks().cast(pa.large_string())
        return pa.Table.from_batches([_fit(key[0].as_py(), text, letters)])

    return sample.select("lang", "turn", "text").groupBy("lang").applyInArrow(fit, MODEL_SCHEMA)


class Parser:
    """Counts the phrases of words under one language."""

    def __init__(self, symbols: bytes, table: bytes, states: int, letters: int):
        self.symbols = np.frombuffer(symbols, np.uint8)
        self.next = np.frombuffer(table, np.int32)
        self.width = len(self.next) // states
        self.bits = np.log2(letters)

    def phrases(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Phrases that each word takes, with the blanks around it; ``length`` is descending, so that long words go on alone."""
        blank = self.symbols[32]
        state = np.full(len(start), self.next[blank], np.int32)
        count = np.ones(len(start), np.int32)
        alive = len(start)
        symbols = self.symbols[data]
        for i in range(int(length[0]) + 1 if len(length) else 0):
            alive = int(np.searchsorted(-length, -i, side="right"))
            ended = int(np.searchsorted(-length, -i, side="left"))
            symbol = symbols[np.minimum(start[:alive] + i, len(data) - 1)]
            symbol[ended:] = blank
            to = self.next[state[:alive] * self.width + symbol]
            fails = np.flatnonzero(to == 0)
            count[fails] += 1
            to[fails] = self.next[symbol[fails]]
            state[:alive] = to
        return count


def identify_language(documents: DataFrame, models: DataFrame, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``documents``; columns of these names are replaced.

    ``lang_pred`` is the language whose reference writes the text in the fewest bits; equal ones go
    to the first in code point order. ``score`` is its share of the probability that these lengths give all
    languages (0 to 1). A null text and one without a letter get ``und`` and score 0, as does every text
    if there is no model. ``models`` has one row of bounded size per language.
    """
    spark = documents.sparkSession
    rows = sorted(models.collect(), key=lambda r: r.lang.encode())
    shared = spark.sparkContext.broadcast([(r.lang, bytes(r.symbols), bytes(r.next), r.states, r.letters) for r in rows])
    rest = [c for c in documents.columns if c.lower() not in ("lang_pred", "score")]

    def identify(batches):
        names = [m[0] for m in shared.value]
        parsers = [Parser(*m[1:]) for m in shared.value]
        for batch, texts in slices(batches, "text"):
            words = split_words(texts, LETTERS)
            # Each different word is parsed once.
            _, one, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
            length = (words.end - words.start)[one]
            order = np.argsort(-length, kind="stable")
            bits = np.zeros((len(texts), len(parsers)))
            for k, parser in enumerate(parsers):
                count = np.empty(len(one), np.int32)
                count[order] = parser.phrases(words.data, words.start[one][order], length[order])
                bits[:, k] = np.bincount(words.text, count[which], len(texts)) * parser.bits
            ascii_letter = (words.data >= 97) & (words.data <= 122)
            at = np.concatenate([[0], np.cumsum(ascii_letter)])
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            lettered = np.diff(at[offsets - offsets[0]]) > 0
            for i in np.flatnonzero(~lettered & (np.diff(words.first) > 0)):
                lettered[i] = any(c.isalpha() for c in texts[i].as_py())
            if names:
                best = bits.argmin(axis=1)
                score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -60)).sum(axis=1)
            else:
                best, score, lettered = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts), bool)
            chosen = np.where(lettered, best, len(names))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([*names, UNKNOWN]).take(pa.array(chosen)), pa.array(np.where(lettered, score, 0.0))],
                names=["row", "text", "lang_pred", "score"])

    # Every text goes to the tasks' Python once, beside the other columns.
    others = [c for c in rest if c != text] or rest
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(text).alias("text"))
    schema = StructType([*rows.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    back = [F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in rest]
    return rows.mapInArrow(identify, schema).select(*back, "lang_pred", "score")


def quarter(key: Column) -> Column:
    """0 to 3 by the checksum of an id's text: 2 is kept out of training."""
    return F.crc32(key.cast("string")) % 4


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out quarter."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = quarter(F.col("doc_id")) == 2
    models = fit_languages(documents.where(~held_out))
    found = identify_language(documents.select("doc_id", "text"), models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
