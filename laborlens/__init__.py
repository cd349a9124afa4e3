"""laborlens: labor-market and web-log analytics as Spark DataFrame jobs.

The package turns raw text exports (visa petition counts, salary-filing lines,
stored salary-search pages, scraped job postings, web-server logs, device
status logs) into typed tables and reports.  Every operator is a function from
DataFrames to a DataFrame built from Spark SQL expressions, so Catalyst sees
the whole plan: filters reach the Parquet scan, aggregations combine on the
map side, and joins are planned from table statistics at run time.

Layout:

* ``functions`` - column-expression builders (name keys, title roles, tag
  masks, byte-literal and HTML text decoding, significance tests).
* ``sources``   - readers and writers for the raw formats.
* ``operators`` - table-to-table jobs per domain.
* ``plans``     - named queries taking ``(spark, root)`` where ``root`` is a
  folder holding the input tables as ``<name>.parquet``.
* ``streaming`` - incremental versions of the log-cleaning jobs.
"""

__version__ = "0.1.0"
