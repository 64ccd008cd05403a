"""Connected components of a graph that is given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.session import work_folder


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of every vertex to the smallest vertex it knows.

    A small star does this with neighbours below the vertex, a large star with those above.
    """
    side = links.where("a > b") if small else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = side.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    # The link to the smallest vertex moves the vertex itself, every other link the neighbour.
    own = F.when(F.col("b") == F.col("least"), F.col("a"))
    moved = own.otherwise(F.col("b")) if small else F.when(F.col("b") > F.col("a"), F.col("b")).otherwise(own)
    return side.join(least, "a").select(moved.alias("a"), F.col("least").alias("b")).where("a != b")


def _are_stars(links: DataFrame) -> bool:
    """Whether every vertex has either one link to a smaller vertex or only links to larger ones."""
    ends = links.select(F.col("a").alias("vertex"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("vertex"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("vertex").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").count() == 0


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``vertex, component``: the smallest vertex that each vertex of ``links`` (columns ``a``, ``b``) reaches.

    Large and small stars alternate until every component is one star; the number of steps grows
    with the logarithm of a component's length. A vertex without links gets no row.
    """
    links = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while not _are_stars(links):
        links = _stored(_star(_star(links, small=False), small=True).distinct(), "links")
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())
