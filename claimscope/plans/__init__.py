"""End-to-end jobs.

Each job reads the claim tables from a data folder, runs its operators as
Spark plans, writes every stage as Parquet under a fresh run folder in the
shared checkpoint folder, and returns its result as a DataFrame read from what
it wrote. The function name is the job's name.
"""
