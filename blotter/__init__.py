"""blotter: incident-record analytics on Spark.

Cleans raw incident extract lines into typed records, encodes time of day, category
and area as numbers, groups the records with reproducible k-means, profiles every
cluster and writes centroids, labelled records and a report, as DataFrame jobs.
"""

__version__ = "0.1.0"
