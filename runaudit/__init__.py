"""runaudit: audit batch-job runs with Spark.

The package turns the raw records of a job service (run listings, task
definitions, exported sources, model replies, registry commands, chat turns)
into audit results: which runs are new, how good each run's output is, whether
its source breaks the written policy, and a scored report per run.

Layout:

* ``sources``   -- typed readers for the input tables and a versioned parquet
                   store with the table changes the jobs need (append, replace
                   by key, upsert, insert if absent, update by key).
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame-to-DataFrame operators, grouped by subject.
* ``plans``     -- whole jobs: the watcher tick, the analyzer, the registry
                   console, and one callable per query over a table folder.
* ``streaming`` -- the same jobs as Structured Streaming queries.
"""

__all__ = ["operators", "plans", "sources", "functions", "streaming"]
