"""wordloom: TF-IDF weighting and keyword search of text collections on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers,
writers and stored tables), ``operators`` (DataFrame-to-DataFrame steps),
``plans`` (ready-made jobs and commands) and ``streaming`` (resumable streams).
"""

__version__ = "0.1.0"
