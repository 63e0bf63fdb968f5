"""Daily natural-gas price and volume feeds on Spark: ingest, mart and analytics."""
