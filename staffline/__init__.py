"""staffline: workforce analytics on Spark.

Effective-dated HR and payroll tables (salaried model with sentinel end dates,
hourly model with null end dates and append-only pay rates) and the container
log of the services that query them, analysed with DataFrame plans.

Layout:

* ``sources``   - declared schemas, table bundles, loaders, sinks
* ``functions`` - shared column expressions (tenure, rounding, matching)
* ``operators`` - reusable history operators (current snapshot, SCD2 change)
* ``plans``     - one DataFrame function per report, search, audit or change
* ``streaming`` - Structured Streaming jobs over the container log
* ``jobs``      - ``(spark, path)`` entry points that load tables and run a plan
"""

__version__ = "0.1.0"
