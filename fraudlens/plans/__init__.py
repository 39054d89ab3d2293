"""Runnable jobs: each reads a landing folder and returns its result DataFrame.

Jobs that write (loads, detection runs, merges, the graph rebuild) keep their
tables in a namespace of Spark's catalog, ``fraud`` unless told otherwise.
"""
