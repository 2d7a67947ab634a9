"""Structured Streaming versions of the incremental jobs.

Every job reads its input as a stream of arriving Parquet files, keeps its
running state in the checkpoint folder it is given, and publishes its result
exactly once: either through the file sink (whose commit log makes appends
exactly-once) or through ``foreachBatch`` writes that are keyed by the batch id
and therefore idempotent when Spark replays a batch after a failure.  Stopping
a job and starting it again with the same checkpoint resumes where it left
off, without loss or double counting.  No watermark is used: late rows count
like any other, however late they arrive.
"""
