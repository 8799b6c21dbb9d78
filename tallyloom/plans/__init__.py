"""End-to-end jobs over a tables folder, each a function of (spark, tables_dir)."""
