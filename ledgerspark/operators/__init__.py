"""Ledger operators: DataFrame in, DataFrame out, Spark built-ins only."""
