"""termgraph: term-mention link graphs and retail sales reports on Spark.

The library is a set of DataFrame -> DataFrame functions grouped by role:

- ``termgraph.functions``: column expressions (mixed-format dates, text cleaning, money).
- ``termgraph.sources``: readers and writers (Parquet tables, CSV exports, graph JSON, stage tables).
- ``termgraph.operators``: the relational steps (mention joins, record lists, journal rankings,
  sales aggregations, validation reports).
- ``termgraph.plans``: end-to-end jobs built from those steps, with command-line entry points.
- ``termgraph.streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
