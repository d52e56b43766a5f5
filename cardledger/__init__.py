"""cardledger: credit-card statement analytics on Spark.

Turns uploaded card statements into typed charge and payment ledgers, stores
them without re-inserting known rows, reports spend per account, month,
category and merchant, forecasts monthly spend and flags unusual charges.
Every operator is a function from DataFrames to DataFrames that runs across
many accounts at once.

Layout:
    sources/    table schemas, statement corpus scans, catalog and JDBC I/O
    functions/  column expressions (normalisation, fingerprints, parsing rules)
    operators/  DataFrame -> DataFrame transformations
    plans/      jobs that bind tables in a folder to operators
    streaming/  Structured Streaming versions of the upsert jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
