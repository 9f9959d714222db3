"""assaylake: protein assay staging, validation and analytical tables on Apache Spark.

The library is a set of lazy ``DataFrame -> DataFrame`` operators (``operators``,
``functions``), readers for the raw inputs (``sources``), writers for staged and
derived tables (``sinks``), table jobs that tie them together (``plans``),
continuous ingestion (``streaming``) and a few Spark ML analyses (``ml``).

The caller owns the ``SparkSession``; nothing here starts or stops one.
"""

__version__ = "0.1.0"
