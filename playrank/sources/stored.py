"""Stored tables: plain Parquet, partitioned by what is written at one time.

A table that many runs write to has a partition for every load, batch or part.
Writing replaces the partitions that the new rows belong to and touches no other, so a
step that is repeated after a stop replaces what it wrote before. Spark moves
finished files into place when the whole write has succeeded.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def replace_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Write ``rows`` into the table at ``path``, replacing the partitions by ``by`` that they belong to.

    ``rows`` may be derived from the table itself. Without rows nothing changes.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path`` under ``schema``, which names its partition columns too; empty before the first write."""
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def rewritten(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to the new folder ``path`` and read back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
