"""Structured Streaming versions of the posting and journal loads.

The streams read Parquet files as they land in a folder. Progress and
deduplication state live in the query's checkpoint folder, so a stream can
stop and restart at any point without losing or repeating a row. Each
micro-batch writes its rows into partitions named by its batch id with
dynamic partition overwrite: a batch replayed after a failure replaces its
own earlier output instead of adding to it.
"""
