"""Incremental versions of the cleaning and monitoring jobs for claims that keep arriving.

Raw claims are read with ``readStream`` from a landing folder, in arrival
order. Progress lives in each query's checkpoint folder, so a stopped query
resumes where it left off, neither losing nor repeating rows.
"""
