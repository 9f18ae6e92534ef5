"""Catalog jobs, each a function of (spark, tables_dir)."""
