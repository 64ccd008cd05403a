"""Turn raw documents into a training stream: language, repeated passages, near copies, benchmark overlap, source mix.

Each stage takes all documents that the one before it kept, as written to storage.
Stages keep every column of the documents; the last adds the place in the stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.llm.decontamination import contamination
from playrank.llm.language import UNKNOWN, fit_languages, identify_language
from playrank.llm.line_dedup import remove_repeated_passages
from playrank.llm.mixing import mix_sources
from playrank.llm.near_duplicates import near_duplicates
from playrank.session import temporary_work, work_folder

#: Stands for a row in the stages that remove rows: ids can be null or repeated.
ROW = "_row"


def _with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of id and text. Rows that share it are copies of one row."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    return _with_row(docs).join(removed, ROW, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in no language, null texts and texts without a letter, and name the language of those without a label.

    Models are learned from the documents' own labels; without any label, only the letters count.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text")
    found = identify_language(labelled, fit_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    kept = {c: F.col("text") if c == "text" else F.col("doc").getField(c) for c in docs.columns}
    return found.select(*[(F.coalesce(kept[c], "lang_pred") if c == "lang" else kept[c]).alias(c) for c in docs.columns])


def remove_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take passages that stand in an earlier document out of the texts, and drop documents that hold nothing else.

    ``n_chars`` follows the text where there is such a column.
    """
    found = remove_repeated_passages(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "text"))
    found = found.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    changed = lambda c: F.when(F.col("n_removed") > 0, new[c]).otherwise(F.col("doc").getField(c)) if c in new else F.col("doc").getField(c)
    return found.select(*[changed(c).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and one of equal rows."""
    path = work_folder(spark, "near_copies")
    with temporary_work(spark):
        found = near_duplicates(_with_row(docs).select(ROW, "text"), key=ROW)
        ids = work_folder(spark, "row_ids")
        _with_row(docs).groupBy(ROW).agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("copies")).write.parquet(ids)
        ids = spark.read.parquet(ids)
        repeated = not ids.where("copies > 1").isEmpty()
        members = found.select(ROW, "component").join(ids, ROW)
        # A null id comes after all others.
        first = members.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).getField(ROW).alias("first"))
        members.join(first, "component").where(F.col(ROW) != F.col("first")).select(ROW).distinct().write.parquet(path)
    kept = _without(docs, spark.read.parquet(path))
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which benchmark items cover a twentieth or more."""
    path = work_folder(spark, "contaminated")
    with temporary_work(spark):
        found = contamination(_with_row(docs).select(ROW, "text"), spark.read.parquet(f"{tables}/benchmark.parquet"), key=ROW)
        found.where("contaminated").select(ROW).distinct().write.parquet(path)
    return _without(docs, spark.read.parquet(path))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Order documents by their position in the mix, repeated as it asks."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("passages", remove_passages),
    ("near copies", keep_one_of_each),
    ("benchmark overlap", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``; every stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = work_folder(spark, f"stage_{name.replace(' ', '_')}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables)
