"""Job entry points. Each job takes a SparkSession and an input path, and returns a DataFrame.

Jobs that modify or export tables also take an `output` directory, where they publish the tables atomically (see
`Store`). It defaults to a new directory under `spark.checkpoint.dir`. Jobs never modify their input, so rerunning
an interrupted job produces the same tables. One job's output can be used as the next job's `source`.

The `sql` directory contains DuckDB reference queries that the tests compare job results against.
"""
