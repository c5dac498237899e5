"""End-to-end jobs: each ``job(spark, data_dir)`` reads the tables of a data folder and returns a DataFrame."""
