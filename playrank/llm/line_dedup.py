"""Remove passages of lines that stand in more than one place, wherever they begin.

Every line begins a chunk that ends with the first line by which it has enough
words, and ends one that begins with the last line from which it has enough.
Where such a chunk ends depends on its own lines only, so a passage is cut into the same
chunks in every document that holds it, and these chunks cover it from its
first line to its last. A chunk is matched as a whole, so lines that are frequent
one by one do not make a passage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.llm.key_filter import split_by_keys
from playrank.session import work_folder

#: A repeated passage is removed if it has at least this many words.
PASSAGE_WORDS = 50

_ID = ["_key", "_hash"]


def _same(left: str, right: str) -> Column:
    return F.col(f"{left}_key").eqNullSafe(F.col(f"{right}_key")) & (F.col(f"{left}_hash") == F.col(f"{right}_hash"))


def _chunks_from_lines(text: Column, words: int) -> Column:
    """For every line, the lines from it on that have ``words`` words together; empty where there are too few.

    A line without words has a chunk only if it follows one with words, so that long runs of
    such lines are not read again from each of them.
    """
    blank, in_line, word = r"[\x20\x09-\x0D]", r"[\x20\x09\x0B-\x0D]", r"[^\x20\x09-\x0D]"
    begins = f"(?:(?={in_line}*+{word})|(?<={word}{in_line}{{0,3}}\\n))"
    chunk = f"(?=((?:{blank}*+{word}++){{{words}}}+[^\\n]*+))"
    return F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(f"\\n(?:{begins}{chunk}|)"), F.lit(1))


def _chunks(documents: DataFrame, words: int) -> DataFrame:
    """All chunks of ``words`` words: ``_key, _hash, line`` (the first), ``n`` (lines) and ``chunk`` (a hash of the lines)."""
    n_lines = lambda x: F.octet_length(x) - F.octet_length(F.replace(x, F.lit("\n"), F.lit(""))) + 1
    valid = F.make_valid_utf8("_text")
    down = F.transform(_chunks_from_lines(valid, words), lambda x, i: F.struct(
        i.alias("line"), F.when(x != "", n_lines(x)).otherwise(0).alias("n"), F.xxhash64(x).alias("chunk")))
    # Chunks that end with a line are those that begin with it in the reversed text.
    up = _chunks_from_lines(F.reverse(valid), words)

    def both(down: Column) -> Column:
        ends = F.transform(F.transform(up, lambda x, i: F.struct(i.alias("i"), F.when(x != "", n_lines(x)).otherwise(0).alias("n"), F.xxhash64(F.lit("up"), x).alias("chunk"))),
                           lambda x: F.struct((F.size(down) - x["i"] - x["n"]).alias("line"), x["n"].alias("n"), x["chunk"].alias("chunk")))
        return F.concat(F.filter(down, lambda x: x["n"] > 0), F.filter(ends, lambda x: (x["n"] > 0) & (F.get(down, x["line"])["n"] != x["n"])))

    return documents.select(*_ID, F.explode(F.flatten(F.transform(F.array(down), both))).alias("x")).select(*_ID, "x.*")


def repeated_lines(documents: DataFrame, passage_words: int = PASSAGE_WORDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Lines that :func:`remove_repeated_passages` takes out: ``_key``, ``_hash`` (of the text), ``lines`` (from 0) and their ``contents``.

    One row per document that loses lines. ``contents`` are read from the place where the passage
    stands first, so that the caller can compare the bytes.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text")).where("_text is not null")
    path = work_folder(spark, "chunks")
    _chunks(rows, passage_words).write.parquet(path)
    chunks = spark.read.parquet(path)
    path = work_folder(spark, "repeated_chunks")
    chunks.groupBy("chunk").count().where("count > 1").select("chunk").write.parquet(path)
    places, _ = split_by_keys(chunks, spark.read.parquet(path), "chunk")
    firsts = places.groupBy("chunk").agg(F.count("*").alias("times"), F.min(F.struct(*_ID, "line")).alias("first")).where("times > 1").drop("times")
    # A chunk that shares lines with its first place, as in a row of equal lines, is no copy of it.
    same_text = F.col("_key").eqNullSafe(F.col("first._key")) & (F.col("_hash") == F.col("first._hash"))
    later = places.join(firsts, "chunk").where(~same_text | (F.col("line") >= F.col("first.line") + F.col("n")))
    lines = later.repartition(*_ID).select(*_ID, "line", "first", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i")).select(
        *_ID, (F.col("line") + F.col("i")).alias("line"), F.struct("first._key", "first._hash", (F.col("first.line") + F.col("i")).alias("line")).alias("first"))
    path = work_folder(spark, "repeated_lines")
    lines.groupBy(*_ID, "line").agg(F.min("first").alias("first")).write.parquet(path)
    covered = spark.read.parquet(path)

    origins = covered.select("first.*").groupBy(*_ID).agg(F.collect_set("line").alias("lines"))
    origins = origins.select(F.col("_key").alias("from_key"), F.col("_hash").alias("from_hash"), "lines")
    split = F.split("_text", "\n")
    holders, _ = split_by_keys(rows, origins.select(F.col("from_key").alias("_key")), "_key")
    contents = holders.withColumnsRenamed({"_key": "to_key", "_hash": "to_hash"}).join(origins, _same("to", "from")).select(
        "from_key", "from_hash", F.explode(F.transform("lines", lambda i: F.struct(i.alias("from_line"), F.get(split, i).alias("content")))).alias("x"))
    contents = contents.select("from_key", "from_hash", "x.*")
    pairs = covered.select(*_ID, "line", F.col("first._key").alias("to_key"), F.col("first._hash").alias("to_hash"), F.col("first.line").alias("to_line"))
    return pairs.join(contents, _same("to", "from") & (F.col("to_line") == F.col("from_line"))).groupBy(*_ID).agg(
        F.collect_set(F.struct("line", "content")).alias("found")).select(*_ID, F.col("found.line").alias("lines"), F.col("found.content").alias("contents"))


def remove_repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``documents`` without the lines of passages that stand elsewhere too; adds ``n_lines`` and ``n_removed``.

    A passage is a run of lines with ``passage_words`` words or more that also stands together, line for
    line, at an earlier place, with which it shares no line; places are ordered by ``key`` and line. The first
    place keeps its lines. Shorter repeated runs stay. Lines end at line feeds; before a line is
    removed, its bytes are compared with those of the first place. A null text stays null and has
    no lines. Rows that repeat an id and its text count as one place and are treated alike. Columns
    named ``n_lines`` or ``n_removed`` are replaced.
    """
    spark = documents.sparkSession
    path = work_folder(spark, "lines_to_remove")
    repeated_lines(documents, passage_words, text, key).write.parquet(path)
    found = spark.read.parquet(path)
    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("n_lines", "n_removed")]
    rows = documents.select(F.struct(*rest).alias("row"), F.col(text).alias("_text"), F.col(key).alias("_key"), F.xxhash64(text).alias("_hash"))
    split = F.split("_text", "\n")
    n_lines = F.when(F.col("_text").isNull(), 0).otherwise(F.size(split))
    touched, whole = split_by_keys(rows, found.select("_key"), "_key")
    whole = whole.select("row.*", n_lines.alias("n_lines"), F.lit(0).alias("n_removed"))

    joined = touched.join(found.withColumnsRenamed({"_key": "of_key", "_hash": "of_hash"}), F.col("_key").eqNullSafe(F.col("of_key")) & (F.col("_hash") == F.col("of_hash")), "left")
    place = lambda i: F.array_position("lines", i)
    kept = F.filter(split, lambda x, i: (place(i) == 0) | (F.get("contents", (place(i) - 1).cast("int")) != x))
    new = F.when(F.col("lines").isNull(), F.col("_text")).otherwise(F.array_join(kept, "\n"))
    n_kept = F.when(F.col("lines").isNull(), n_lines).otherwise(F.size(kept))
    columns = [new.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in rows.schema["row"].dataType.names]
    return joined.select(*columns, n_lines.alias("n_lines"), (n_lines - n_kept).alias("n_removed")).unionByName(whole)


def passage_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its text after repeated passages are removed, and how many lines it had and lost."""
    out = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return out.select("doc_id", "n_lines", "n_removed", "text")
