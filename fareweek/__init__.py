"""fareweek: load airline-fare observation feeds with Spark.

Reads delivered gzip tab-separated feed files, decodes them strictly into typed fares, groups them
into observation weeks, selects the weeks to load, converts prices through a price service while
keeping failed rows marked, and writes week-partitioned tables or search-index documents.
"""
