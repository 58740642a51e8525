"""Change-data-capture analytics for a partner network, built on Spark DataFrames.

The package turns a raw broker feed of nested JSON events about dealers, their users,
sales leads, distributors and loyalty programs into staging tables, dimensions, facts and
KPI marts, plus profiling, reconciliation and data-quality reports.

Layout:
    functions   Column helpers (timestamp text rules, boundary differences, exact rates)
    sources     raw-feed parsing, side-feed loaders and table sinks
    operators   reusable DataFrame operators (latest per key, flatten, distinct counts)
    plans       the datasets: staging, dimensions, facts, marts, analytics
    streaming   Structured Streaming ingestion and incremental maintenance
    jobs        one entry point per dataset taking (spark, root)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
