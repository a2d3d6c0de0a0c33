"""Incremental jobs over the ratings log read as a stream.

Each job is a Structured Streaming query with a checkpoint location (its
saved progress) and a sink folder, where every batch is merged into a keyed
table (:mod:`simrec.sources.batches`).  A query stopped at any point and
restarted from its checkpoint neither loses nor re-applies rows.  A ``read_*``
function returns the table.
"""
