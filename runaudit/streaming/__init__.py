"""The watcher, analyzer and measurements as Structured Streaming queries.

Every stream reads an input table as a file stream, keeps its offsets and
state in a checkpoint under the shared checkpoint folder, and writes audit
tables from ``foreachBatch`` into a ``TableStore``. Each micro-batch writes
table versions named after its batch id and reads the state as of the batch
before, so a batch replayed after a failure rewrites the same versions
instead of applying its changes twice.
"""
