"""fitspark: workout analytics on Spark.

Loads nested workout JSON and CSV exports in batches or as a stream, validates and
deduplicates them into workout and GPS route tables, reports on each import, publishes
spreadsheet-ready snapshots, and answers training questions (pace over time, cumulative
distance, the run nearest a moment, weekly summaries) with DataFrame and SQL operations.
"""

from fitspark.session import configure, scratch_dir

__all__ = ["configure", "scratch_dir"]
