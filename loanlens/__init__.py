"""loanlens: loan-portfolio analytics as composable Spark DataFrame operators.

Subpackages:

- ``functions``: column expressions (date parsing, week numbering, rounding, exact sums).
- ``sources``: readers for the snapshot tables, the zipped CSV deliveries and the CSV line parser.
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, quality, reports, risk,
  experiments, forecasting, segmentation, default model, merging).
- ``plans``: ready-made jobs ``(spark, tables_dir) -> DataFrame`` that read the tables,
  compose operators and write the tables a job must leave behind.
- ``streaming``: Structured Streaming jobs over the live CSV feed.
"""

__version__ = "0.1.0"
