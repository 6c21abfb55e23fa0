"""ratewise: a Spark-native warehouse for daily exchange rates against the rouble.

Archived XML rate documents are parsed and upserted into a raw table; the raw
table's change feed is replicated into stage as a restartable stream; stage
feeds a star schema (date and currency dimensions around a daily rate fact),
a mart of day-over-day changes in exact decimals, and threshold alerts.
"""
