"""Runnable jobs.  Each takes a session and a folder of input tables.

A data folder holds ``<table>.parquet`` per input table.  Jobs return a
DataFrame; those that persist tables, models or stream state write them
under a fresh folder inside ``spark.checkpoint.dir``.
"""
