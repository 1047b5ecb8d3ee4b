"""ledgerlens: spending-ledger analytics on Apache Spark.

The package answers questions about a ledger of spending transactions
(totals, shares, rankings, trends and pivots by category, payment mode and
calendar period), profiles any flat table (distributions, correlation,
outliers, missing values, duplicates, budget variance), and moves ledgers in
and out of CSV exports, catalog tables and relational databases.

Every analysis is a lazy DataFrame transformation made of Spark built-ins, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans
partial aggregation before each shuffle.

Layout:
    functions/  column expressions (calendar, money, CSV fields)
    operators/  reusable DataFrame -> DataFrame building blocks
    plans/      the named ledger questions, dashboard reports and profile
    sources/    table readers, CSV export loading, catalog and JDBC I/O
    streaming/  Structured Streaming loaders for export lines
    queries     one function per named query over a folder of tables
"""

__version__ = "0.1.0"
