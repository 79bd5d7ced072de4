"""fareline: trip and event analytics on Spark.

The package turns raw monthly trip files and message dumps into typed,
partitioned tables, a cleaned star schema, revenue and ranking reports,
data-quality results, a tip-prediction model, and streaming counts, windows,
routes and joins.  Every job is a Spark DataFrame/SQL plan; Python code that
runs inside tasks is limited to small, Arrow-batched helpers.

Layout:
    fareline.sources    reading and writing tables, files, databases
    fareline.functions  Column-level expressions (codes, ids, codecs, tokens)
    fareline.operators  generic DataFrame operators (joins, dedupe, ranking,
                        set operations, aggregates, data tests)
    fareline.plans      the trip warehouse models and reports
    fareline.streaming  Structured Streaming jobs and sinks
    fareline.ml         the tip regression
    fareline.jobs       runnable jobs over a folder of input tables
"""

__all__ = ["session"]
