"""lodestar: DataFrame-in, DataFrame-out analytics on Apache Spark.

The package is organised by what a function consumes and produces:

* ``functions``  - column expressions (tokens, time parsing, geometry, vectors)
* ``sources``    - readers and parsers for awkward inputs (logs, mail, fixed width,
                   XML, HTML, self-describing JSON) and the table loader
* ``operators``  - reusable relational building blocks (as-of joins, ranking,
                   quantiles, profiling, sampling, statistics, evaluation)
* ``plans``      - end-to-end analyses built from the pieces above
* ``streaming``  - Structured Streaming jobs with checkpointed, restartable state

Every analysis is a lazy DataFrame plan; only sinks, model fits and small
metadata lookups start Spark jobs early.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
