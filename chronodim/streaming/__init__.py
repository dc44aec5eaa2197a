"""Load jobs built on Structured Streaming.

Each job returns a configured ``DataStreamWriter``. Start it with a trigger of your choice, or pass
it to :func:`~chronodim.streaming.batches.run_available_now` to process the available data and stop.
No job uses a watermark, because a dimension must accept arbitrarily late records.
"""
