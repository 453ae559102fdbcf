"""quarry: reusable Spark DataFrame operators and the analyses built from them.

Layout:

* ``quarry.sources``   readers and writers (CSV, JSON, text, paged APIs, nested JSON sinks)
* ``quarry.operators`` data-quality, join, aggregate, window, ordering and set operators
* ``quarry.functions`` ``Column`` builders for parsing text, money, times and arrays
* ``quarry.plans``     domain analyses (crime, collisions, trades, routes, metering, ...)
* ``quarry.streaming`` incremental versions of the metering and viewing jobs

Every operator takes and returns DataFrames; none collects data rows to the driver
except ``drop_null_columns``, whose output schema depends on the data.
"""

__version__ = "0.1.0"
