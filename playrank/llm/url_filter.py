"""Judge web addresses by rules, and where no rule fits, by the words in their names.

Host names run words together. A unigram model, counted over the parts that
addresses write apart, splits them by the most probable reading; naive
Bayes then weighs the words of host and path. All counts stay in tables: the
most frequent words go to every task, the others are joined.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.llm.key_filter import split_by_keys
from playrank.session import work_folder

#: Words of unwanted sites. Addresses that hold one, written apart, are the blocked examples that the model learns from.
BLOCKED_WORDS = ("adult", "ads", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")
#: English words that names often join to others; they count as seen once more than they are.
COMMON_WORDS = ("best", "blog", "buy", "cheap", "club", "farm", "free", "live", "mail", "news", "online", "play", "shop", "site", "store", "track", "video", "web", "win", "world")
#: The most frequent words that go to every task; the others are joined.
VOCABULARY = 100_000
#: Rules of (host, path, verdict): a rule fits its host and all below it, if the path begins with the rule's.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

_PART = r"([a-z]+|[0-9]+|[^\x00-\x7f]+)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path joined) and ``verdict``; null without one."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        choice = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def segment(name: str, cost: dict[str, float], unknown: float) -> list[str]:
    """The most probable split of a name into words; an unknown word costs ``unknown`` for each letter and once more."""
    best = [(0.0, 0)]
    longest = max(map(len, cost), default=1)
    for end in range(1, len(name) + 1):
        options = [(best[at][0] + cost[w], at) for at in range(max(0, end - longest), end) if (w := name[at:end]) in cost]
        # An unknown word may have any length, so it grows from its start.
        options += [(best[at][0] + unknown * (end - at + 1), at) for at in range(max(0, end - 64), end)]
        best.append(min(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def _look_up(rows: DataFrame, table: DataFrame, on: str, value: str, frequent: int) -> DataFrame:
    """``rows`` with ``value`` of their ``on`` from ``table``, whose ``frequent`` rows of greatest ``n`` are sent to the rows."""
    near = rows.join(F.broadcast(table.orderBy(F.desc("n"), on).limit(frequent).select(on, value)), on, "left")
    far = near.where(F.col(value).isNull()).drop(value).join(table.select(on, value), on)
    return near.where(F.col(value).isNotNull()).unionByName(far)


def _split_names(names: DataFrame, counts: DataFrame, known: tuple[str, ...], frequent: int) -> DataFrame:
    """Add ``words`` to ``names`` (``name``, ``n``): the most probable split by ``counts`` (``word``, ``n``); ``known`` words count once more."""
    spark = names.sparkSession
    listed = F.col("word").isin(*known)
    top = counts.where(~listed).orderBy(F.desc("n"), "word").limit(frequent).collect()
    times = {r["word"]: r["n"] for r in [*top, *counts.where(listed).collect()]}
    # Words that no address writes apart are known all the same.
    for word in known:
        times[word] = times.get(word, 0) + 1
    total = (counts.agg(F.sum("n")).first()[0] or 0) + len(set(known))
    shared = spark.sparkContext.broadcast(({w: math.log(total / n) for w, n in times.items()}, max(map(len, times)), total))

    rare = counts.where(F.lit(False))
    if len(top) == frequent:
        last = top[-1] if top else None
        after = (F.col("n") < last["n"]) | ((F.col("n") == last["n"]) & (F.col("word") > last["word"])) if last else F.lit(True)
        rare = counts.where(~listed & after)
    longest = rare.agg(F.max(F.length("word"))).first()[0]
    found = names.withColumn("rare", F.lit(None).cast("array<struct<word:string,n:bigint>>"))
    if longest:
        starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
        lengths = F.sequence(F.lit(1), F.least(F.length("name") - F.col("at") + 1, F.lit(longest)))
        pieces = starts.select("name", "at", F.explode(lengths).alias("size")).select("name", F.col("name").substr(F.col("at"), F.col("size")).alias("word"))
        maybe, _ = split_by_keys(pieces, rare.select("word"), "word")
        inside = maybe.join(rare, "word").groupBy("name").agg(F.collect_set(F.struct("word", "n")).alias("rare"))
        found = names.join(inside, "name", "left")

    def split(batches):
        cost, longest, total = shared.value
        for batch in batches:
            words = []
            for name, rare in zip(batch.column("name").to_pylist(), batch.column("rare").to_pylist()):
                own = {w: cost[w] for at in range(len(name)) for end in range(at + 1, min(len(name), at + longest) + 1) if (w := name[at:end]) in cost}
                own |= {r["word"]: math.log(total / r["n"]) for r in rare or ()}
                words.append(segment(name, own, math.log(total + 1)))
            yield pa.RecordBatch.from_arrays([batch.column("name"), batch.column("n"), pa.array(words, pa.list_(pa.string()))], names=["name", "n", "words"])

    path = work_folder(spark, "split_names")
    found.select("name", "n", "rare").mapInArrow(split, "name string, n long, words array<string>").write.parquet(path)
    return spark.read.parquet(path)


def judge_urls(urls: DataFrame, url: str = "url", rules=RULES, blocked=BLOCKED_WORDS, vocabulary: int = VOCABULARY) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to ``urls``; columns of these names are replaced.

    The verdict is that of the longest rule that fits; else ``block`` if naive Bayes finds the address more
    likely among blocked ones (``score``, its log-odds, is above 0), else ``allow``. An address that is null or has no ``://``
    has an empty host and path and is allowed. The words and both classes are counted over all
    of ``urls``. The ``vocabulary`` most frequent words go to every task; the result does not depend on it.
    """
    spark = urls.sparkSession
    rest = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict", "score")]

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = work_folder(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    rows = stored(urls.select(F.monotonically_increasing_id().alias("id"), F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"),
                              host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")), "addresses")
    in_host, in_path = (F.regexp_extract_all(c, F.lit(_PART), F.lit(1)) for c in (F.col("host"), F.lower("path")))
    counts = stored(rows.select(F.explode(F.concat(in_host, in_path)).alias("word")).groupBy("word").agg(F.count("*").alias("n")), "address_words")
    host_names = rows.select("id", F.explode(F.array_distinct(in_host)).alias("name"))
    names = _split_names(host_names.groupBy("name").agg(F.count("*").alias("n")), counts, (*COMMON_WORDS, *blocked), vocabulary)
    host_words = _look_up(host_names, names, "name", "words", vocabulary).groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words"))
    of_host, of_path = F.coalesce("words", F.array().cast("array<string>")), F.array_distinct(in_path)
    mark = lambda kind, words: F.transform(words, lambda w: F.concat(F.lit(f"{kind} "), w))
    bad = F.arrays_overlap(F.concat(of_host, of_path), F.array(*map(F.lit, blocked)).cast("array<string>"))
    learned = stored(rows.select("id", "host", "path").join(host_words, "id", "left").select(
        "id", F.concat(mark("host", of_host), mark("path", of_path)).alias("words"), bad.alias("bad")), "address_tokens")

    n_bad, n_good = learned.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    classes = stored(learned.select(F.explode("words").alias("word"), "bad").groupBy("word").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")), "token_classes")
    all_bad, all_good = (x + 1 for x in classes.agg(F.coalesce(F.sum(F.col("bad") + 1), F.lit(0)), F.coalesce(F.sum(F.col("good") + 1), F.lit(0))).first())
    odds = classes.select("word", "n", (F.log((F.col("bad") + 1) / all_bad) - F.log((F.col("good") + 1) / all_good)).alias("odds"))
    sums = _look_up(learned.select("id", F.explode("words").alias("word")), odds, "word", "odds", 2 * vocabulary).groupBy("id").agg(F.sum("odds").alias("odds"))
    score = F.coalesce("odds", F.lit(0.0)) + math.log((n_bad + 1) / (n_good + 1))
    judged = rows.join(sums, "id", "left").withColumn("score", score).withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    guess = F.when((F.col("score") > 0) & (F.col("host") != ""), "block").otherwise("allow")
    return judged.select("row.*", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", guess).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
