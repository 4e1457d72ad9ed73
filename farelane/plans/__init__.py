"""Named queries. Each takes a SparkSession and the fleet's ``Tables``, and returns a DataFrame.

A query that runs a batch or streaming job creates new directories for it in the shared scratch space
and returns the output written there. If a query can be expressed in plain SQL, the equivalent
statement is stored next to it as ``<name>.sql``.
"""
