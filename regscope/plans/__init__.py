"""Query entry points. Each takes ``(spark, source_dir, **parameters)``,
reads the raw registry tables under ``source_dir`` and returns a DataFrame."""
