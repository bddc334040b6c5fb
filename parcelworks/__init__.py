"""parcelworks: property mass-appraisal analytics on Spark.

Turns landed property extracts, parcel shapes, assessment rows and census
figures into core tables, a sale-price model, value distributions, review
tables and published map assets. Every job is a DataFrame plan; see
``parcelworks.plans.jobs`` for the runnable jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
