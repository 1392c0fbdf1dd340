"""lendlens: credit features for consumer lending, built as Spark DataFrame jobs.

The package turns loan orders, risk scores, identity records, two app-store
crawls and device app-install logs into borrower feature tables, a clean app
catalog, categorised install logs, similarity matches for uncategorised apps
and data-quality reports.

Layout:

* ``sources``   - readers and writers: declared-schema table scans, the crawl
  text parser, CSV scans, staged and published tables, id-list export.
* ``functions`` - column expressions: text normalisation, date parsing,
  similarity scores.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks, composable with
  ``df.transform``.
* ``plans``     - the jobs: each takes ``(spark, tables_dir)`` and returns the
  result DataFrame; the ones that publish a table write it first.
* ``streaming`` - the continuously running install de-duplication.
"""

__version__ = "0.1.0"
