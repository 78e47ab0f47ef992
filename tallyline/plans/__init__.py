"""The named jobs.  Each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder of Parquet tables named after the inputs (``messages``,
``doc_lines``, ``dataset_lines``, ``models``, ``feature_specs``, ``documents``,
``embeddings``, ``events``).  SQL constants next to a job state what it returns
in plain SQL over the same tables; the tests compare the two.
"""
