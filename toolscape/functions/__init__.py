"""Column expressions that trigger no Spark jobs and are independent of the catalogue schema."""
