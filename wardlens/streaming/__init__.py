"""Structured Streaming jobs over the operational change logs.

Every job reads a table folder as a file stream, keeps its progress (and
any operator state) in a checkpoint folder, and writes to a sink that a
replayed micro-batch cannot corrupt: either Spark's file sink, whose
commit log makes it exactly-once, or a keyed table whose batches are
stored under their batch id (see ``wardlens.sources.sinks``).  A job
stopped at any point and started again with the same folders neither
loses nor repeats input.
"""
