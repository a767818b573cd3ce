"""Help-desk ticket analytics on Spark.

The package contains column expressions (``functions``), DataFrame transformations
(``operators``), readers and writers (``sources``), model training and explainability (``models``),
incremental processing (``streaming``) and the runnable jobs that combine them (``plans``).
"""

__version__ = "0.1.0"
