"""ratecraft: curate, validate and analyse a rated item catalog with Spark.

The package is organised as plain functions over lazy DataFrames:

* ``sources``    - read landed JSON payloads and stored tables, write and export tables
* ``functions``  - column expressions (parsing, repair, scoring, distribution tails)
* ``operators``  - DataFrame -> DataFrame building blocks (filters, rollups, profiles,
                   quality rules, statistical tests, distributions, ordering)
* ``plans``      - whole jobs over a folder of tables, one per published report
* ``streaming``  - incremental ingestion and crawl monitoring with Structured Streaming

Operators never change session settings and never persist their inputs.
"""

__version__ = "0.1.0"
