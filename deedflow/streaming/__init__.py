"""Structured Streaming jobs over landing sales lines and release archives.

Every job writes through ``foreachBatch`` into folders named by the batch
id, each made visible by one rename once complete.  A batch replayed after
a restart finds its folder and skips the write, so with the query's own
checkpoint (offsets and commits) each landed row is counted exactly once.
"""
