"""Score texts with a language model that mixes bit predictors.

Each word is written as a few bits by a prefix code in which frequent words are
short. Several predictors, each with a context of its own (none, the word before, the two
before), count which bit followed in their hashed context. Their
opinions are added on the logistic scale with weights that a gate chooses by how
much the contexts have seen, and the sum is refined by how often such sums
proved right. Counts, weights and refinement are learned online: every bit is predicted
before it is learned from. Words outside the code share one code word, under which
they have the frequencies of the whole corpus.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.llm.words import NOT_BLANK, hash_words, list_array, mix, slices, split_words
from playrank.session import work_folder

#: Words that have a code of their own.
CODED_WORDS = 4094
#: Most frequent words whose counts go to every task; the counts of others are joined.
SHARED_WORDS = 131_072
#: Slots of each hashed context's counts, as a power of two.
SLOT_BITS = 20
#: Added to every count of the unigram frequencies.
SMOOTHING = 0.1
#: Different words that a task gathers before it hands their counts on.
GATHERED = 1_000_000
TEXT_BYTES = 400_000
CONTEXTS = 3
_SEEN = np.array([1, 3, 10, 40])
GATES = (len(_SEEN) + 1) ** 2
_STEPS = 33

PART_SCHEMA = "kind int, slot long, zeros double, ones double"


class Lookup:
    """Numbers of known hashes, found by open addressing; -1 for others."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.mask = np.uint64((1 << max(4, (4 * len(keys)).bit_length())) - 1)
        self.table = np.full(int(self.mask) + 1, -1, np.int32)
        left, slot = np.arange(len(keys), dtype=np.int32), keys & self.mask
        while len(left):
            free = self.table[slot] < 0
            self.table[slot[free]] = left[free]
            out = self.table[slot] != left
            left, slot = left[out], (slot[out] + np.uint64(1)) & self.mask

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), -1, np.int32)
        if not len(self.keys):
            return found
        left, slot = np.arange(len(hashes)), hashes & self.mask
        while len(left):
            number = self.table[slot]
            hit = (number >= 0) & (self.keys[number] == hashes[left])
            found[left[hit]] = number[hit]
            on = ~hit & (number >= 0)
            left, slot = left[on], (slot[on] + np.uint64(1)) & self.mask
        return found


class Code:
    """A Huffman code: symbol s passes ``nodes[first[s]:first[s + 1]]`` and takes the ``bits`` there."""

    def __init__(self, weights: np.ndarray):
        heap = [(float(w), s, s) for s, w in enumerate(weights)]
        heapq.heapify(heap)
        parent, n = {}, len(weights)
        while len(heap) > 1:
            (a, _, x), (b, _, y) = heapq.heappop(heap), heapq.heappop(heap)
            parent[x], parent[y] = (n, 0), (n, 1)
            heapq.heappush(heap, (a + b, n, n))
            n += 1
        paths = []
        for s in range(len(weights)):
            path = []
            while s in parent:
                s, bit = parent[s]
                path.append((s - len(weights), bit))
            paths.append(path[::-1])
        self.first = np.cumsum([0, *map(len, paths)])
        flat = np.array([x for p in paths for x in p], np.int64).reshape(-1, 2)
        self.nodes, self.bits = flat[:, 0], flat[:, 1].astype(bool)
        self.size = max(1, len(weights) - 1)


def _stretch(zeros, ones):
    return np.log((ones + 0.4) / (zeros + 0.4))


def _squash(x):
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


class Mixer:
    """Predicts the bits of texts; ``learn`` does so while it gathers counts and weights."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, coded: int, other: float, ends: float):
        self.known = Lookup(hashes)
        self.coded = coded
        # Symbols: the words of the code, then the end of a text, then every other word.
        self.code = Code(np.concatenate([counts[:coded], [ends + 1, other + 1]]))
        slots = 1 << SLOT_BITS
        self.counts = [np.zeros((2, self.code.size if k == 0 else slots), np.float32) for k in range(CONTEXTS)]
        self.weights = np.tile([1.0, 0.3, 0.3], (GATES, 1))
        self.slope = np.full((GATES, CONTEXTS), 50.0)
        self.used = np.zeros(GATES)
        self.right = np.zeros((2, GATES * _STEPS))

    def symbols(self, hashes: np.ndarray, first: np.ndarray):
        """Symbols of all texts with an end after each, the number of each word, and where texts begin."""
        number = self.known(hashes)
        at = first + np.arange(len(first))
        symbol = np.full(at[-1], self.coded, np.int64)
        inside = np.ones(at[-1], bool)
        inside[at[1:] - 1] = False
        symbol[inside] = np.where((number >= 0) & (number < self.coded), number, self.coded + 1)
        return symbol, number, at

    def contexts(self, symbol: np.ndarray, at: np.ndarray):
        """For every bit: the slots of its contexts, the bit, and the place of its symbol."""
        one = np.concatenate([[self.coded], symbol[:-1]])
        one[at[:-1]] = self.coded
        two = np.concatenate([[self.coded], one[:-1]])
        two[at[:-1]] = self.coded
        length = np.diff(self.code.first)[symbol]
        place = np.repeat(np.arange(len(symbol)), length)
        path = np.arange(len(place)) - np.repeat(np.cumsum(length) - length - self.code.first[symbol], length)
        node = self.code.nodes[path]
        before = mix((one + 1).astype(np.uint64))
        slots, shift = [node], np.uint64(64 - SLOT_BITS)
        for context in (before, mix(before + (two + 7).astype(np.uint64))):
            slots.append(((context[place] + node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9) >> shift).astype(np.int64))
        return slots, self.code.bits[path], place

    def learn(self, hashes: np.ndarray, first: np.ndarray) -> None:
        symbol, _, at = self.symbols(hashes, first)
        slots, bits, _ = self.contexts(symbol, at)
        if not len(bits):
            return
        seen = [c[:, s] for c, s in zip(self.counts, slots)]
        opinions = [_stretch(*s) for s in seen]
        gate = np.searchsorted(_SEEN, seen[1].sum(axis=0), side="right") * (len(_SEEN) + 1) + np.searchsorted(_SEEN, seen[2].sum(axis=0), side="right")
        total = sum(self.weights[gate, k] * x for k, x in enumerate(opinions))
        chance = _squash(total)
        step = gate * _STEPS + np.clip(np.rint(total * 2) + _STEPS // 2, 0, _STEPS - 1).astype(np.int64)
        self.right += [np.bincount(step[bits == b], minlength=GATES * _STEPS) for b in (False, True)]
        miss, steep = bits - chance, chance * (1 - chance)
        for k, x in enumerate(opinions):
            self.slope[:, k] += np.bincount(gate, steep * x * x, GATES)
            self.weights[:, k] += np.bincount(gate, miss * x, GATES) / self.slope[:, k]
        self.used += np.bincount(gate, minlength=GATES)
        for c, s in zip(self.counts, slots):
            for b in (False, True):
                c[int(b)] += np.bincount(s[bits == b], minlength=c.shape[1]).astype(np.float32)

    def parts(self):
        """What was learned, as rows that can be added up over tasks: counts, weighted weights, refinement."""
        for kind, table in enumerate([*self.counts, self.right]):
            slot = np.flatnonzero(table.any(axis=0))
            yield kind, slot, table[0, slot], table[1, slot]
        yield CONTEXTS + 1, np.arange(GATES * CONTEXTS), np.repeat(self.used, CONTEXTS), (self.weights * self.used[:, None]).ravel()

    def load(self, parts) -> "Mixer":
        """Make ready to score with the sums of all tasks' parts."""
        for kind, slot, zeros, ones in parts:
            if kind <= CONTEXTS:
                table = self.right if kind == CONTEXTS else self.counts[kind]
                table[0, slot], table[1, slot] = zeros, ones
            else:
                self.weights.ravel()[slot] = np.where(zeros > 0, ones / np.maximum(zeros, 1), self.weights.ravel()[slot])
        self.opinions = [_stretch(*c).astype(np.float32) for c in self.counts]
        self.gates = [np.searchsorted(_SEEN, c.sum(axis=0), side="right").astype(np.uint8) for c in self.counts[1:]]
        # A sum that was seen often speaks for itself, a rare one for what the mixer makes of it.
        middle = _squash((np.tile(np.arange(_STEPS), GATES) - _STEPS // 2) / 2)
        self.shift = (_stretch(self.right[0] + 30 * (1 - middle), self.right[1] + 30 * middle) - np.log(middle / (1 - middle))).astype(np.float32)
        return self

    def log_chance(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Natural log-probability of each text's symbols."""
        slots, bits, place = self.contexts(symbol, at)
        gate = self.gates[0][slots[1]].astype(np.int64) * (len(_SEEN) + 1) + self.gates[1][slots[2]]
        total = sum(self.weights[gate, k] * x[s] for k, (x, s) in enumerate(zip(self.opinions, slots)))
        total += self.shift[gate * _STEPS + np.clip(np.rint(total * 2) + _STEPS // 2, 0, _STEPS - 1).astype(np.int64)] / 2
        cost = np.logaddexp(0, np.where(bits, -total, total))
        text = np.searchsorted(at, place, side="right") - 1
        return -np.bincount(text, cost, len(at) - 1)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over the column ``text``; stored, and returned as read back."""
    def count(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged():
            words, which = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
            return words, np.bincount(which, np.concatenate([h[1] for h in held])).astype(np.int64)

        def out():
            words, n = merged()
            for s in range(0, len(words), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(words[s:s + 100_000].view(np.int64)), pa.array(n[s:s + 100_000])], names=["word", "n"])

        for _, texts in slices(batches, "text"):
            held.append(np.unique(hash_words(split_words(texts, NOT_BLANK)), return_counts=True))
            if sum(len(h[0]) for h in held) > 2 * GATHERED:
                held = [merged()]
                if len(held[0][0]) > GATHERED:
                    yield from out()
                    held = []
        if held:
            yield from out()

    path = work_folder(texts.sparkSession, "word_counts")
    texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def score_texts(documents: DataFrame, training: Column, text: str = "text", key: str = "doc_id", coded_words: int = CODED_WORDS) -> DataFrame:
    """Score every document with a model of those that the condition ``training`` selects.

    One row per document: ``key``; ``n_tokens`` (its words and one end; words stand between blanks, A-Z count as
    a-z); ``n_known`` (tokens that training texts have); ``train_tokens``; ``base_score``, the
    sum of log10((c + 0.1) / (N + 0.1 * (V + 1))) over tokens; ``score``, the log10 probability that the model
    gives the text, where all words that training lacks count as one; and ``bits_per_byte``, the same per byte of text and end.
    A null text is an empty one. Without training texts, nothing is known and every text has probability 1.
    """
    spark = documents.sparkSession
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("train"))
    counts = word_counts(rows.where("train"))
    ends = rows.where("train").count()
    words, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toArrow()
    hashes, frequency = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    coded = min(coded_words, len(hashes))
    other = words - int(frequency[:coded].sum())
    model = (hashes, frequency, coded, float(other), float(ends))
    vocabulary = spark.sparkContext.broadcast(model)

    def learn(batches):
        mixer = Mixer(*vocabulary.value)
        for _, texts in slices(batches, "text", TEXT_BYTES):
            w = split_words(texts, NOT_BLANK)
            mixer.learn(hash_words(w), w.first)
        for kind, slot, zeros, ones in mixer.parts():
            for s in range(0, len(slot), 100_000):
                e = slice(s, s + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slot[e]), kind, np.int32)), pa.array(slot[e]), pa.array(zeros[e].astype(float)), pa.array(ones[e].astype(float))], names=["kind", "slot", "zeros", "ones"])

    # The model has a bounded number of slots, however many texts it learns from.
    learned = rows.where("train").select("text").mapInArrow(learn, PART_SCHEMA).groupBy("kind", "slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).select(
        "kind", F.col("slot").cast("int").alias("slot"), F.col("zeros").cast("float").alias("zeros"), F.col("ones").cast("float").alias("ones")).toArrow()
    kind, slot, zeros, ones = (c.to_numpy() for c in learned.columns)
    parts = spark.sparkContext.broadcast([(k, slot[kind == k], zeros[kind == k], ones[kind == k]) for k in range(CONTEXTS + 2)])

    def score(batches):
        hashes, frequency, coded, other, ends = vocabulary.value
        mixer = Mixer(*vocabulary.value).load(parts.value)
        log_count = np.append(np.log10(frequency + SMOOTHING), 0.0)
        for batch, texts in slices(batches, "text", TEXT_BYTES):
            w = split_words(texts, NOT_BLANK)
            h = hash_words(w)
            symbol, number, at = mixer.symbols(h, w.first)
            n, plain = len(texts), number >= coded
            rare = number < 0
            size = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(np.diff(at)), pa.array(np.diff(size)),
                pa.array(np.bincount(w.text[~rare], minlength=n)), pa.array(np.bincount(w.text, log_count[number], n).astype(float)),
                pa.array(np.bincount(w.text[plain], log_count[number[plain]], n).astype(float)), pa.array(np.bincount(w.text[plain | rare], minlength=n)),
                pa.array(mixer.log_chance(symbol, at) / math.log(10), pa.float64()), list_array(h[rare].view(np.int64), np.concatenate([[0], np.cumsum(rare)])[w.first]),
            ], names=["row", "key", "n_tokens", "bytes", "n_known", "base", "plain", "n_plain", "coded", "rare"])

    path = work_folder(spark, "scored_texts")
    kind = documents.schema[key].dataType.simpleString()
    rows.select("row", "key", "text").mapInArrow(score, f"row long, key {kind}, n_tokens long, bytes long, n_known long, base double, plain double, n_plain long, coded double, rare array<long>").write.parquet(path)
    scored = spark.read.parquet(path)
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_sum"), F.count("n").alias("rare_known"))
    total, different = words + ends, kinds + (ends > 0)
    per_token = math.log10(total + SMOOTHING * (different + 1))
    per_other = math.log10(other + SMOOTHING * (kinds - coded + 1))
    rare_sum = F.coalesce("rare_sum", F.lit(0.0))
    base = F.col("base") + rare_sum + math.log10(ends + SMOOTHING) - F.col("n_tokens") * per_token
    model_score = (F.col("coded") + F.col("plain") + rare_sum - F.col("n_plain") * per_other) if total else F.lit(0.0)
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), model_score.alias("score"),
        (-model_score * math.log2(10) / (F.col("bytes") + 1)).alias("bits_per_byte"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probabilities of every document, learned from nine tenths of them."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    tenth = lambda c: F.crc32(c.cast("string")) % 10
    found = score_texts(documents, tenth(F.col("doc_id")) != 0)
    return found.select("doc_id", (tenth(F.col("doc_id")) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
