"""wardline: clinic activity, booking and workforce analytics on PySpark.

The package is organised as

* ``sources``   - declared table schemas, readers and the small set of writers
                  (versioned tables, run ledgers) that loads need;
* ``functions`` - Column-level helpers (text matching, code splitting, dates);
* ``operators`` - reusable DataFrame operators (current versions, rule coding,
                  lookups, effective-dated joins, as-of look-ups, windows);
* ``plans``     - the reports and loads composed from them;
* ``streaming`` - Structured Streaming versions of the incremental jobs.

Every report takes DataFrames and returns a DataFrame; the ``run_*`` functions
read the tables from a folder of Parquet files and call the report.
"""

__version__ = "0.1.0"
