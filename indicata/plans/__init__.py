"""Jobs composed from the operators; each public job takes ``(spark, tables_dir)``."""
