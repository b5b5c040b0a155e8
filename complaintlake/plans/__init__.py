"""Jobs: operators wired to the stored tables, each a function of (spark, data_dir)."""
