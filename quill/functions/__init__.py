"""``Column -> Column`` expressions, all native Spark SQL (no Python UDFs)."""
