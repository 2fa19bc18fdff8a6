"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries never modify their input directory. Those that run a job use a separate workspace: ``workspace_dir`` if given,
otherwise a temporary one in the cluster's shared directory. Results are computed as of ``now``, which defaults to the
2024 year-end close for reproducibility. The ``sql`` package has reference SQL implementations of most queries.
"""
