"""Ready-made jobs, one function of (spark, base_dir) per result."""
