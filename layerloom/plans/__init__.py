"""Built-in queries over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

``layerloom.sources.tables`` declares the directory's tables. A query only selects rows and settings, and
delegates processing to the operators, jobs and streams. Output models and tables are written under
``spark.layerloom.output.dir``, falling back to ``spark.checkpoint.dir`` if that is not set.
"""
