"""courierflow: Spark jobs that turn raw delivery records into duration features and models.

Subpackages:

* ``sources``   typed readers, ingest and sinks for the delivery tables
* ``functions`` column expressions shared by the operators
* ``operators`` DataFrame-in, DataFrame-out transforms (cleaning, imputation,
  windows, as-of joins, encoders, profiles, blenders, boosted trees, metrics)
* ``plans``     named jobs over a folder of tables, with the SQL that states
  their results where it can
* ``streaming`` Structured Streaming ingest and telemetry aggregation
"""

__version__ = "0.1.0"
