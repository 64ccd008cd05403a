"""Structured Streaming jobs.

Every job reads its source as a stream, writes through an exactly-once sink
(Spark's file sink, or ``foreachBatch`` commits tagged with the micro-batch
id) and keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off and its final tables do not depend on how the input was
batched. ``run_available`` drives a job over everything that has arrived.
"""
