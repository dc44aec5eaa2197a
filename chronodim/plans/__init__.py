"""Load plans: the reads, operators and writes that make up one run against stored tables.

A step takes a :class:`~chronodim.sources.store.Run` as its first argument and uses the run's
timestamp as the load time. Pass it to :meth:`~chronodim.sources.store.Store.run_once` to make it
atomic and idempotent.
"""
