"""Named jobs over a folder of delivery tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from that folder and returns
a DataFrame. Where the result can be stated in SQL, ``courierflow/plans/sql/<job>.sql`` states
it for DuckDB over the same tables (registered as views under their table names).
"""
