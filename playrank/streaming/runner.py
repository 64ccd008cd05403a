"""Running streaming queries to completion over the data that has arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from playrank.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``landing_dir``, under its explicit schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
