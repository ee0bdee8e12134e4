"""horizonkit: multi-horizon customer feature jobs on Spark DataFrames.

Subpackages:

- ``functions``: measures, day-number helpers and column expressions;
- ``operators``: DataFrame-in, DataFrame-out operators (features, histories,
  pairs, rollups, reports, approximate summaries, feature maps);
- ``sources``: JSON-lines and Parquet readers and writers, delivered-line
  parsing, file inventories and seeded synthetic data;
- ``plans``: end-to-end jobs over a folder of tables;
- ``streaming``: Structured Streaming versions of the rollups and features.
"""

__version__ = "0.1.0"
