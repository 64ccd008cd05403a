"""Find documents with nearly the same words by a chosen-path similarity join.

Every document has a signature of minwise tokens: for each of many hash
functions, the shingle with the least value. A tree sends the documents of a
node on by a few of these tokens that the node chooses, so that similar documents
are likely to stay together and others part. Nodes that have become small are
compared exhaustively, first by signature and then by their full shingle sets.
Independent trees bring the chance of missing a link below any target.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from playrank.llm.components import smallest_reachable
from playrank.llm.key_filter import split_by_keys
from playrank.llm.words import NOT_BLANK, hash_words, mix, slices, split_words
from playrank.session import work_folder

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Minwise tokens in a signature.
SIGNATURE = 96
#: Tokens by which a node sends each document on. With similarity s, a pair stays together with chance p = 1 - (1 - s * p)**2 at any depth.
BRANCHES = 2
#: Chance of finding a link of exactly the wanted similarity.
RECALL = 0.99995
#: Documents that a node may have to be compared exhaustively.
SMALL_NODE = 256
#: Documents in a block of a node that is larger and can't be parted.
BLOCK = 1024
#: A child with more than this share of its parent holds documents that are alike; more tokens would not part them.
ALIKE = 0.5
#: Standard deviations by which a signature may understate the similarity of a pair that is looked at.
SLACK = 4.5
PAIRS_AT_ONCE = 50_000
#: Neighbouring documents are compared all with all, token by token, if at least this share of the pairs is wanted.
TILE_FILLED = 0.1

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``size`` words, where each text's begin, and a hash of each text's word sequence.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = split_words(texts, NOT_BLANK)
    h, first = hash_words(words), words.first
    count = np.diff(first)
    place = np.arange(len(h), dtype=np.int64) - np.repeat(first[:-1], count)
    sequence = np.zeros(len(h) + 1, np.uint64)
    np.cumsum(mix(h + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), out=sequence[1:])
    whole = mix(sequence[first[1:]] - sequence[first[:-1]] + count.astype(np.uint64))
    shingles = h.copy()
    for k in range(1, size):
        shingles[:len(h) - k] = mix(shingles[:len(h) - k] * np.uint64(3) + h[k:])
    keep = place < np.repeat(np.maximum(count - size + 1, np.minimum(count, 1)), count)
    short = (count > 0) & (count < size)
    shingles[first[:-1][short]] = whole[short]
    return shingles[keep], np.concatenate([[0], np.cumsum(keep)])[first], whole


def _distinct(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text in order, under the number of the text, and how many there are."""
    n = len(first) - 1
    bits = np.uint64(max(1, n.bit_length()))
    text = np.repeat(np.arange(n, dtype=np.uint64), np.diff(first))
    keys = np.sort((text << (np.uint64(64) - bits)) | (shingles >> bits))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys, np.bincount((keys >> (np.uint64(64) - bits)).astype(np.int64), minlength=n)


def profiles(documents: DataFrame, size: int = SHINGLE_WORDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, n`` (different shingles), ``content`` (hash of the word sequence) and ``signature`` of every document."""
    def profile(batches):
        for batch, texts in slices(batches, "text"):
            shingles, first, whole = shingle_hashes(texts, size)
            count = _distinct(shingles, first)[1]
            full = np.flatnonzero(np.diff(first))
            signature = np.zeros((len(texts), SIGNATURE), np.uint16)
            low = (shingles >> np.uint64(32)).astype(np.uint32)
            for k, m in enumerate(_MULTIPLIERS):
                if len(full):
                    least = np.minimum.reduceat(low * m, first[:-1][full])
                    signature[full, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
            data = pa.py_buffer(signature.tobytes())
            offsets = pa.py_buffer((np.arange(len(texts) + 1) * SIGNATURE * 2).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(count), pa.array(whole.view(np.int64)),
                pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, data])], names=["key", "n", "content", "signature"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(profile, f"key {kind}, n long, content long, signature binary")


def _signatures(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("signature")
    data = np.frombuffer(column.buffers()[2], np.uint16) if len(batch) else np.zeros(0, np.uint16)
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset] // 2 if len(batch) else 0
    return data[start:start + len(batch) * SIGNATURE].reshape(len(batch), SIGNATURE)


def _send_on(node: np.ndarray, signature: np.ndarray):
    """The child nodes that rows go to: each node chooses ``BRANCHES`` tokens by its own hash."""
    row = np.arange(len(node))
    turn = mix(node)
    for b in range(BRANCHES):
        chosen = ((turn >> np.uint64(8 * b)) % np.uint64(SIGNATURE // BRANCHES)).astype(np.int64) + b * (SIGNATURE // BRANCHES)
        yield mix(node ^ mix(signature[row, chosen].astype(np.uint64) + (chosen.astype(np.uint64) << np.uint64(20)) + np.uint64(1)))


def _grow(docs: DataFrame, schema: StructType, trees: int, percent: int) -> DataFrame:
    """Children of the roots. Documents whose sizes rule out a link have no root in common."""
    step = math.log(100 / percent)

    def roots(batches):
        for batch in batches:
            n, signature = batch.column("n").to_numpy(), _signatures(batch)
            size_class = np.floor(np.log(np.maximum(n, 1)) / step + 1e-9).astype(np.uint64)
            for tree in range(trees):
                for up in (0, 1):
                    root = mix(size_class + np.uint64(up + 1000 * (tree + 1)))
                    for child in _send_on(root, signature):
                        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(child.view(np.int64))], names=["key", "node"])

    return docs.mapInArrow(roots, schema)


def _branch(rows: DataFrame, schema: StructType) -> DataFrame:
    def on(batches):
        for batch in batches:
            node = batch.column("node").to_numpy().view(np.uint64)
            for child in _send_on(node, _signatures(batch)):
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(child.view(np.int64)), batch.column("size")], names=["key", "node", "parent_size"])

    return rows.mapInArrow(on, schema)


def _same_tokens(signature: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many tokens the documents ``i`` and ``j`` share. Pairs that fill a tile are looked up in it, which is far cheaper."""
    same = np.empty(len(i), np.uint8)
    if not len(i):
        return same
    row, width = int(i.min()), int(j.max()) - int(j.min()) + 1
    height = int(i.max()) - row + 1
    if len(i) >= TILE_FILLED * height * width:
        columns, left = np.ascontiguousarray(signature[j.min():j.max() + 1].T), np.ascontiguousarray(signature[row:row + height].T)
        tile = np.zeros((height, width), np.uint8)
        for a, b in zip(left, columns):
            tile += a[:, None] == b
        return tile[i - row, j - j.min()]
    for s in range(0, len(i), PAIRS_AT_ONCE):
        p, q = i[s:s + PAIRS_AT_ONCE], j[s:s + PAIRS_AT_ONCE]
        same[s:s + PAIRS_AT_ONCE] = np.add.reduce((signature[p] == signature[q]).view(np.uint8), axis=1, dtype=np.uint8)
    return same


def _compare(batch: pa.RecordBatch, percent: int, every: bool):
    """Likely links within each node of a batch that is sorted by node and n.

    Either enough of the best ones to hold its components together as all of them would, or ``every`` one
    between different components.
    """
    node, n, side, component = (batch.column(c).to_numpy() for c in ("node", "n", "side", "component"))
    signature = _signatures(batch)
    number = np.cumsum(np.concatenate([[0], node[1:] != node[:-1]]))
    span = int(n.max()) * 100 // percent + 2
    last = np.searchsorted(number * span + n, number * span + n * 100 // percent, side="right")
    many = last - np.arange(len(n)) - 1
    share = percent / 100
    least = (share - SLACK * math.sqrt(share * (1 - share) / SIGNATURE)) * SIGNATURE
    found = []
    ends = np.cumsum(many)
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + PAIRS_AT_ONCE, PAIRS_AT_ONCE)))
    for a, b in zip(cuts, np.append(cuts[1:], len(n))):
        i = np.repeat(np.arange(a, b), many[a:b])
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(many[a:b]) - many[a:b], many[a:b])
        across = ((side[i] == 0) | (side[i] != side[j])) & (component[i] != component[j])
        i, j = i[across], j[across]
        same = _same_tokens(signature, i, j)
        ok = same >= least
        found.append(np.stack([i[ok], j[ok], same[ok].astype(np.int64)]))
    i, j, same = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    if every:
        return i, j
    # Documents of a node that are known to be of one component are one part from the start.
    order = np.lexsort((component, number))
    starts = np.concatenate([[True], (component[order][1:] != component[order][:-1]) | (number[order][1:] != number[order][:-1])])
    label, chosen = np.empty(len(n), np.int64), []
    label[order] = order[np.maximum.accumulate(np.where(starts, np.arange(len(n)), 0))]
    i, j, same = i[label[i] != label[j]], j[label[i] != label[j]], same[label[i] != label[j]]
    while len(i):
        # Each part takes its best link to another part, until no link leads from one part to another.
        ends = np.concatenate([label[i], label[j]])
        # The link with most common tokens; of equal ones, the first.
        value = np.concatenate([same, same]) * len(ends) + np.arange(len(ends))[::-1]
        most = np.full(len(n), -1)
        np.maximum.at(most, ends, value)
        best = np.unique((len(ends) - 1 - most[most >= 0] % len(ends)) % len(i))
        chosen.append(np.stack([i[best], j[best]]))
        p, q = label[i[best]], label[j[best]]
        root = np.arange(len(n))
        np.minimum.at(root, np.maximum(p, q), np.minimum(p, q))
        while (root != root[root]).any():
            root = root[root]
        label = root[label]
        apart = label[i] != label[j]
        i, j, same = i[apart], j[apart], same[apart]
    return np.concatenate(chosen, axis=1) if chosen else (i, j)


def _merge_overlapping(nodes: DataFrame) -> DataFrame:
    """``key, node, size`` of large nodes, those with mostly the same documents made one.

    Documents that are alike stay together in every tree, so each tree has a large node of them. Every
    node goes whole into the one that most of its documents have as their first: no pair is parted.
    """
    spark = nodes.sparkSession
    path = work_folder(spark, "overlapping_nodes")
    first = F.min("node").over(Window.partitionBy("key"))
    nodes.select("key", "node").withColumn("first", first).write.parquet(path)
    nodes = spark.read.parquet(path)
    shared = nodes.groupBy("node", "first").agg(F.count("*").alias("shared"))
    into = shared.groupBy("node").agg(F.max_by("first", F.struct("shared", "first")).alias("into"))
    path = work_folder(spark, "merged_nodes")
    nodes.join(into, "node").select("key", F.col("into").alias("node")).distinct().write.parquet(path)
    merged = spark.read.parquet(path)
    return merged.join(merged.groupBy("node").agg(F.count("*").alias("size")), "node").select("key", "node", "size")


def _by_node(batches):
    """Join and cut sorted batches so that no node is in two."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        if not len(table):
            continue
        batch = table.to_batches()[0]
        node = batch.column("node").to_numpy()
        cut = int(np.flatnonzero(node != node[-1])[-1]) + 1 if node[0] != node[-1] else 0
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut)
    if rest is not None and len(rest):
        yield rest


def _candidates(leaves: DataFrame, schema: StructType, percent: int) -> DataFrame:
    """Links that hold each node together if they are right, under the node's number."""
    def compare(batches):
        for batch in _by_node(batches):
            i, j = _compare(batch, percent, every=False)
            if len(i):
                keys = batch.column("key")
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(i)), keys.take(pa.array(j)), batch.column("node").take(pa.array(i))], names=["a", "b", "node"])

    pairs = leaves.repartition("node").sortWithinPartitions("node", "n", "key").mapInArrow(compare, schema)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "node").where("a != b")


def _resolve(parts: DataFrame, schema: StructType, size: int, percent: int) -> DataFrame:
    """Links between different components within each node, by full shingle sets; enough of them to join all that are linked."""
    def resolve(batches):
        for batch in _by_node(batches):
            i, j = _compare(batch, percent, every=True)
            if not len(i):
                continue
            component = batch.column("component").to_numpy()
            _, which, many = np.unique(component, return_inverse=True, return_counts=True)
            swap = many[which[i]] > many[which[j]]  # the document of the smaller component looks for the others
            x, y = np.where(swap, j, i), np.where(swap, i, j)
            used = np.unique(np.concatenate([x, y]))
            sets, counts = [], []
            for _, texts in slices([batch.select(["text"]).take(pa.array(used))], "text"):
                shingles, first, _ = shingle_hashes(texts, size)
                for a, b in zip(first[:-1], first[1:]):
                    sets.append(np.unique(shingles[a:b]))
                    counts.append(len(sets[-1]))
            counts = np.array(counts)
            first = np.cumsum(counts) - counts
            names, number = np.unique(np.concatenate(sets), return_inverse=True)
            held = np.zeros(len(names), bool)
            x, y = np.searchsorted(used, x), np.searchsorted(used, y)
            order = np.argsort(x, kind="stable")
            x, y = x[order], y[order]
            starts = np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1]]))
            found, part = [], np.arange(len(many))  # components with the same part are joined by links found so far
            for a, b in zip(starts, np.append(starts[1:], len(x))):
                own, others = x[a], y[a:b]
                own_part = part[which[used[own]]]
                others = others[part[which[used[others]]] != own_part]
                if not len(others):
                    continue
                held[number[first[own]:first[own] + counts[own]]] = True
                before = np.cumsum(counts[others]) - counts[others]
                at = np.arange(counts[others].sum()) + np.repeat(first[others] - before, counts[others])
                shared = np.add.reduceat(held[number[at]].astype(np.int64), before)
                held[number[first[own]:first[own] + counts[own]]] = False
                linked = others[shared * 100 >= (counts[own] + counts[others] - shared) * percent]
                parts, one = np.unique(part[which[used[linked]]], return_index=True)
                found += [(used[own], used[k]) for k in linked[one]]
                if len(parts):
                    part[np.isin(part, parts)] = own_part
            if found:
                p, q = np.array(found).T
                keys = batch.column("key")
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(p)), keys.take(pa.array(q))], names=["a", "b"])

    return parts.repartition("node").sortWithinPartitions("node", "n", "key").mapInArrow(resolve, schema)


def _verify(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs with ``linked``: whether their full shingle sets are similar enough; and the texts of all their documents."""
    spark = pairs.sparkSession
    keys = pairs.select(F.col("a").alias("key")).unionByName(pairs.select(F.col("b").alias("key"))).distinct()
    path = work_folder(spark, "compared_keys")
    keys.write.parquet(path)
    path, keys = work_folder(spark, "compared_texts"), spark.read.parquet(path)
    split_by_keys(documents, keys, "key")[0].join(keys, "key").write.parquet(path)
    texts = spark.read.parquet(path)

    def verify(batches):
        for batch, left in slices(batches, "left"):
            right = batch.column(batch.schema.get_field_index("right")).cast(pa.large_string())
            sets = []
            for column in (left, right):
                shingles, first, _ = shingle_hashes(column, size)
                keys, count = _distinct(shingles, first)
                sets.append((keys, count))
            (a, n_a), (b, n_b) = sets
            both = np.intersect1d(a, b, assume_unique=True)
            bits = np.uint64(max(1, len(batch).bit_length()))
            shared = np.bincount((both >> (np.uint64(64) - bits)).astype(np.int64), minlength=len(batch))
            linked = shared * 100 >= (n_a + n_b - shared) * percent
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked)], names=["a", "b", "linked"])

    joined = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("key").alias("b"), F.col("text").alias("right")), "b")
    schema = StructType([*pairs.schema, StructField("linked", BooleanType())])
    path = work_folder(spark, "compared_pairs")
    joined.select("a", "b", "left", "right").mapInArrow(verify, schema).write.parquet(path)
    return spark.read.parquet(path), texts


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, recall: float = RECALL,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, n_shingles, component`` of every document: ``component`` is the smallest ``key`` that links lead to.

    Words stand between blanks, A-Z count as a-z, and a document is the set of its ``shingle_words``-word
    shingles; one with fewer words is a single shingle. Two documents are linked if at least
    ``percent`` % of their joint shingles are common. Texts with the same words are linked without comparison. A
    document without words, or with a null text, is linked with nothing. Rows that share a key count as
    linked; a row without a key has no component.
    """
    spark = documents.sparkSession
    kind = documents.schema[key]
    field = lambda name: StructField(name, kind.dataType)
    path = work_folder(spark, "profiles")
    profiles(documents, shingle_words, text, key).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = rows.where("n > 0 and key is not null").groupBy("content").agg(F.min("key").alias("first"))
    path = work_folder(spark, "different_texts")
    different = rows.where("n > 0").join(groups, "content").where(F.col("key") == F.col("first"))
    different.select("key", "n", "signature", "content").dropDuplicates(["key", "content"]).drop("content").write.parquet(path)
    docs = spark.read.parquet(path)

    # A pair stays together in one tree with the largest p for which p = 1 - (1 - share * p) ** 2.
    share = percent / 100
    stays = (BRANCHES * share - 1) / share**2
    trees = math.ceil(math.log(1 - recall) / math.log(1 - stays))
    level = _grow(docs, StructType([field("key"), StructField("node", LongType())]), trees, percent).withColumn("parent_size", F.lit(None).cast("long"))
    small = None
    while True:
        path = work_folder(spark, "nodes")
        level.write.parquet(path)
        level = spark.read.parquet(path)
        sizes = level.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        path = work_folder(spark, "sized_nodes")
        level.join(sizes, "node").write.parquet(path)
        level = spark.read.parquet(path)
        alike = F.coalesce(F.col("size") > F.col("parent_size") * ALIKE, F.lit(False))
        done = level.where((F.col("size") <= SMALL_NODE) | alike).select("key", "node", "size")
        small = done if small is None else small.unionByName(done)
        level = level.where((F.col("size") > SMALL_NODE) & ~alike)
        if level.isEmpty():
            break
        schema = StructType([field("key"), StructField("node", LongType()), StructField("parent_size", LongType())])
        level = _branch(level.select("key", "node", "size").join(docs, "key"), schema)

    large = small.where(F.col("size") > BLOCK)
    if not large.isEmpty():
        small = small.where(F.col("size") <= BLOCK).unionByName(_merge_overlapping(large))

    # A large node of documents that are alike is cut into blocks. Each is compared with the first of them, which links nearly all.
    blocks = F.ceil(F.col("size") / BLOCK)
    small = small.withColumn("block", F.pmod(F.xxhash64("key"), blocks)).withColumn("blocks", blocks)
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    at = lambda block, side: F.struct(F.when(F.col("blocks") == 1, F.col("node")).otherwise(F.xxhash64("node", block)).alias("node"), side.cast("int").alias("side"))
    first_block = F.transform(others, lambda b: at(b, F.when(b == 0, 0).otherwise(2)))
    nodes = small.select("key", F.explode(F.when(F.col("block") == 0, first_block).otherwise(F.array(at(F.col("block"), F.lit(1))))).alias("at")).select("key", "at.*")

    link = StructType([field("a"), field("b"), StructField("node", LongType())])
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def search(nodes: DataFrame, component: DataFrame | None, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Candidates between different components of each node, the same once checked, and their texts."""
        path = work_folder(spark, name)
        leaves = nodes.join(docs, "key")
        leaves = leaves if component is None else leaves.join(component, "key", "left")
        own = F.col("key") if component is None else F.coalesce("component", "key")
        _candidates(leaves.withColumn("component", F.xxhash64(own)), link, percent).write.parquet(path)
        candidates = spark.read.parquet(path)
        return candidates, *_verify(candidates.select("a", "b").distinct(), texts, shingle_words, percent)

    # Rows with the same key and different texts count as linked.
    several = rows.where("n > 0 and key is not null").groupBy("key").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low != high")
    same_key = rows.join(several.select("key"), "key").join(groups, "content").select(F.col("key").alias("a"), F.col("first").alias("b")).where("a != b")

    candidates, checked, compared = search(nodes, None, "candidates")
    reached = smallest_reachable(checked.where("linked").select("a", "b").unionByName(same_key))

    def joined(links: DataFrame) -> DataFrame:
        """The components once ``links`` are added to those that stand."""
        return smallest_reachable(reached.select(F.col("vertex").alias("a"), F.col("component").alias("b")).unionByName(links.select("a", "b")))

    # In a large node, whoever is outside its largest component is compared with all others.
    large = small.where("blocks > 1").join(reached.withColumnRenamed("vertex", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    path = work_folder(spark, "large_nodes")
    large.write.parquet(path)
    large = spark.read.parquet(path)
    largest = large.groupBy("node", "component").agg(F.count("*").alias("members")).groupBy("node").agg(
        F.max_by("component", F.struct("members", "component")).alias("largest"), F.sum("members").alias("all"), F.max("members").alias("most"))
    largest = largest.where(F.col("all") > F.col("most")).withColumn("parts", F.ceil((F.col("all") - F.col("most")) / BLOCK)).drop("all", "most")
    large = large.join(largest, "node").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")))
    cell = lambda part, block, side: F.struct(F.xxhash64("node", part, block, F.lit("rest")).alias("node"), F.lit(side).alias("side"))
    everyone = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: cell(p, F.col("block"), 1))
    outside = F.when(F.col("component") != F.col("largest"), F.transform(others, lambda b: cell(F.col("part"), b, 2))).otherwise(F.array())
    rest = large.select("key", F.explode(F.concat(everyone, outside)).alias("at")).select("key", "at.*")
    if not rest.isEmpty():
        more_candidates, more_checked, more_compared = search(rest, reached.withColumnRenamed("vertex", "key"), "more_candidates")
        reached = joined(more_checked.where("linked"))
        candidates, checked = candidates.unionByName(more_candidates), checked.unionByName(more_checked)
        nodes = nodes.unionByName(rest)
        compared = compared.unionByName(more_compared.join(compared.select("key"), "key", "left_anti"))

    # Where a link that held a node together proves wrong, others of the node may still do so, unless links elsewhere already do.
    apart = checked.where("not linked")
    for end in ("a", "b"):
        apart = apart.join(reached.select(F.col("vertex").alias(end), F.col("component").alias(f"component_{end}")), end, "left")
    apart = apart.where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b").distinct()
    path = work_folder(spark, "doubtful_nodes")
    candidates.join(apart, ["a", "b"]).select("node").distinct().write.parquet(path)
    wrong = spark.read.parquet(path)
    if not wrong.isEmpty():
        parts = nodes.join(wrong, "node").join(docs, "key").join(compared, "key").join(reached.withColumnRenamed("vertex", "key"), "key", "left")
        parts = parts.withColumn("component", F.xxhash64(F.coalesce("component", "key")))
        more = _resolve(parts, StructType([field("a"), field("b")]), shingle_words, percent)
        reached = joined(more)
    reached = reached.withColumnRenamed("vertex", "first")
    members = rows.where("n > 0 and key is not null").select("key", "n", "content").join(groups, "content").join(reached, "first", "left").select(
        "key", "n", F.coalesce("component", "first").alias("component"))
    alone = rows.where("n = 0 or key is null").select("key", "n", F.col("key").alias("component"))
    return members.unionByName(alone).select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component")


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to, by two-word shingles, and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=2)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("component") == F.col("doc_id")).alias("kept"))
