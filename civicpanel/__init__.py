"""Spark-native operators and jobs for regional public-health time-series panels.

The library reshapes landed feed pages (paged JSON documents) and a national
facility-by-week hospital file into dashboard tables: county, ZIP and state
daily panels, demographic snapshots, hospital occupancy roll-ups and data
quality reports. Every job is a lazy DataFrame plan built from built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans the shuffles.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
