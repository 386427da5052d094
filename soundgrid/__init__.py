"""soundgrid: Spark-native cleaning, alignment, statistics and episode detection for sensor level series.

Every operator is a pure ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
operators chain with ``df.transform`` and Catalyst sees one plan from the Parquet scan to the sink.
"""

from soundgrid.config import CleanConfig, EventConfig, ReadingColumns

__all__ = ["CleanConfig", "EventConfig", "ReadingColumns"]
