"""Structured Streaming jobs: continuous ingestion and running genre statistics.

All jobs write through ``foreachBatch`` into folders keyed by the micro-batch
id. Spark records a batch's input offsets in the checkpoint before running it
and replays a batch that did not commit, with the same id and the same input;
overwriting that batch's folder then makes the replay idempotent. Together
this gives exactly-once results across stops, restarts and executor loss.
"""
