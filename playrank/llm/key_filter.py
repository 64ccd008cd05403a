"""Leave out most rows that a join would drop before their texts are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in a filter. A filter has a row for each at most, so it can go to every task however many keys it stands for.
FILTER_WORDS = 1 << 18


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be among ``keys`` (a column of the same name), and rows where it is surely not.

    Every key sets one bit of a filter of fixed size. The first part holds all matching rows and a
    few others, the more the fuller the filter. Null is a key like any other.
    """
    hashed = F.xxhash64(column)
    word, bit = F.pmod(hashed, F.lit(FILTER_WORDS)).cast("int"), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")
    one = F.expr("array(" + ",".join(f"shiftleft(1L, {i})" for i in range(64)) + ")")
    bits = keys.select(word.alias("_word"), F.get(one, bit).alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    there = F.coalesce(F.col("_bits").bitwiseAND(F.get(one, bit)) != 0, F.lit(False))
    return marked.where(there).drop("_word", "_bits"), marked.where(~there).drop("_word", "_bits")
