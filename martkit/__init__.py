"""martkit: PySpark jobs that turn raw ride and learner deliveries into checked data marts.

Modules:

- ``functions``: column expressions (parsing, calendar labels, text splitting).
- ``operators``: DataFrame-in, DataFrame-out building blocks (dedupe, ordered
  positions, interpolation, banding, profiling, key checks, graphs, learning).
- ``sources``: table specs, readers and writers, versioned publishing.
- ``plans``: the rental mart and learner refresh jobs and their reports.
- ``streaming``: Structured Streaming ingest and live aggregates over ride records.
- ``jobs``: one callable per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
