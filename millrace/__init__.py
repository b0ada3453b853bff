"""millrace: DataFrame and Structured Streaming building blocks for everyday data engineering.

The package is organised by what a job does:

* ``sources``   -- reading tables, files, message topics and databases; writing sinks.
* ``functions`` -- column expressions (text, dates, JSON, numbers) shared by many jobs.
* ``operators`` -- reusable DataFrame -> DataFrame steps: cleaning, parsing, joins,
  aggregation helpers, rollups and table maintenance.
* ``streaming`` -- stream consumers: receipts, change data capture, logins, imports, files.
* ``analytics`` -- ready-made analyses, one module per subject area.
* ``plans``     -- runnable jobs: functions of ``(spark, tables_dir)`` that load the raw
  tables of a subject area and return the finished report as a DataFrame.

Every function builds a lazy Spark plan; nothing is collected to the driver unless a
function says so.
"""

__version__ = "0.1.0"
