"""claimscope: a PySpark engine for finding unusual billing in medical claims.

The package is a set of DataFrame-to-DataFrame operators (``operators``), the
column expressions they share (``functions``), readers and writers
(``sources``), end-to-end jobs that read claim tables and write each stage
before the next one starts (``plans``), and incremental versions of the
cleaning and monitoring jobs for claims that keep arriving (``streaming``).
"""

__version__ = "0.1.0"
