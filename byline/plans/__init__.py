"""Jobs over the stored tables: each takes a session and a data folder and returns a DataFrame.

A data folder holds the Parquet tables ``articles``, ``excluded_editors``,
``article_uploads`` and ``run_requests``.
"""
