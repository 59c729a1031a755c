"""Immunization registry analytics on Apache Spark.

Every job answers for the whole population, or a whole batch or stream of
requests, in one Spark plan: dose follow-up, population reports, validated
registrations and dose application, beacon scans and search.
"""

__version__ = "0.1.0"
