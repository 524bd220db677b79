"""Streaming jobs that incrementally update stored tables.

Invoices can arrive weeks late and must still be counted, so no job uses a watermark. Inherently small
state is kept in Spark's state store, while state that grows with the full history is kept in a stored
table. In that case, a micro-batch shuffles only the stored rows matching its keys and appends its
changes. These are merged on read, and every sixteenth append compacts the partition.

Each ``stream_*`` job processes all available data and returns the table. To run a job continuously,
build its ``Feed`` and call ``start`` with a trigger interval.
"""
