"""starledger: retail star-schema analytics on Spark.

Reports, loaders and checks over a store-sales fact table and a versioned
store dimension, written as DataFrame plans so Catalyst chooses the physical
strategy and the work spreads over the cluster.

Subpackages:
  sources    - readers for the typed tables and the raw pipe-delimited files
  functions  - column expressions (labels, money text, day-key calendar, field typing)
  operators  - reusable DataFrame operators (filters, joins, aggregates, ranking, top-k)
  plans      - the reports and jobs built from those operators
  streaming  - Structured Streaming ingestion and running aggregates
"""

__version__ = "0.1.0"
