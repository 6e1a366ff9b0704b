"""Structured Streaming over arriving transactions.

Sources read Parquet files as they land in a folder. Every query keeps a checkpoint,
so a restart resumes from the last committed micro-batch without losing or repeating
output. Stateless queries (filters, stream-static joins) write with the exactly-once
file sink. Queries that must count each delivery once use ``foreachBatch``: each
micro-batch finds the deliveries not seen before by an anti-join against the stored
ones (pruned to the dates the micro-batch touches) and writes its results under its
own batch id, so a retried micro-batch overwrites exactly its own output.
"""
