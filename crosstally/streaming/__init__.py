"""Structured Streaming jobs.

Each function starts a query and returns it. By default the query processes all available data and
stops; with ``every`` it keeps running. The checkpoint is stored in the output table's directory and
every write is labelled with its batch ID, giving exactly-once results across restarts.
"""
