"""tillroll: batch and streaming retail sales analytics on Spark DataFrames.

Reports rank stores, items and days by revenue or volume over a day range,
profile and clean the raw extracts, and keep totals current as extract files
arrive. Every job is declared with the DataFrame API so Catalyst can push
filters into the scan, prune columns and aggregate before shuffling.
"""

__version__ = "0.1.0"
