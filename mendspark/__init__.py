"""mendspark: Spark jobs for master-data migration and repair-service analytics.

The package is organised the way a data team runs the work:

* ``sources``   - declared schemas, typed readers, extracts and publishing.
* ``functions`` - Column-level helpers (text standardization, strict parsing, time arithmetic).
* ``operators`` - DataFrame-in, DataFrame-out transformations; no I/O.
* ``plans``     - runnable jobs that read the raw tables from a folder, call operators and,
                  where the job calls for it, write results (quarantine, published masters).
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
