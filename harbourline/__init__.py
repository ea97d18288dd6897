"""Spark jobs for an insurance data warehouse.

The package turns the warehouse's recurring data work into DataFrame
operators and jobs:

* ``operators`` - joins, aggregations, windows, filters and table-state
  updates shared by the jobs;
* ``functions`` - column expressions (text clean-up, dates, codes, JSON);
* ``sources`` - readers and writers for Parquet, delimited text, UTF-16
  files and JDBC;
* ``plans`` - the jobs themselves (volume monitors, bot detection,
  sanctions lists, master data, claims, calls, CRM sync, finance);
* ``streaming`` - Structured Streaming forms of the recurring jobs.

Every job is lazy: it returns a DataFrame and lets Catalyst plan it.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming"]
