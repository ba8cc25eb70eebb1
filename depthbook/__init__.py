"""Level-2 order book reconstruction and feed-health analytics on Spark.

Captured exchange frames are parsed, sequenced and folded into exact-decimal
books per instrument; the best levels after every applied message land in a
partitioned Parquet lake. Feed logs and scraped metrics become health reports.
Every operator takes and returns DataFrames.
"""

__all__ = ["schemas"]
