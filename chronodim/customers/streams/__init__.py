"""Streaming load jobs that each process an entire stored table.

The table is replayed as files in several batches. Between batches, the stream is stopped and
restarted from its checkpoint.
"""
