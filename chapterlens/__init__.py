"""Reading analytics for e-book apps on Apache Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (parsing and
storage of the raw formats), ``operators`` (DataFrame-to-DataFrame steps),
``plans`` (one query per function of ``(spark, data_dir)``) and ``streaming``.
"""

__version__ = "0.1.0"
