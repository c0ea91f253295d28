"""fjordfolio: multi-currency portfolio analytics on Apache Spark.

Cleans and merges a versioned trade ledger typed into a spreadsheet, derives
daily NOK cross rates from reference-rate XML, converts trades and holdings to
NOK, and reports cost, value, profit and allocation by position, instrument,
strategy and asset group, with data tests that reconcile those reports.
"""

__version__ = "0.1.0"
