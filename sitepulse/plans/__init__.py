"""Ready-to-run jobs: each takes ``(spark, base_dir, **params)``, reads the
tables under ``base_dir`` and returns a DataFrame."""
