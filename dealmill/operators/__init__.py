"""DataFrame-to-DataFrame transformations.

Operators never read the system clock or write job outputs. Those that reuse an intermediate result
materialize it in the shared workspace directory, so calling them triggers Spark jobs.
"""
