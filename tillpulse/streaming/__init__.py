"""Structured Streaming jobs over sensor messages and till receipts.

Sources are folders of Parquet files read as streams (the stand-in for a
message hub). Every job writes through a checkpoint, so a stopped query
resumes where it left off; sinks are either Spark's exactly-once file sink or
``foreachBatch`` writers that key their output by batch id and are therefore
safe when a micro-batch is replayed.
"""
