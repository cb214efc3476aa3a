"""Farm-produce market analytics on Apache Spark.

The library turns price reports, weather pages and exchange-rate downloads into tables that
help growers decide what to plant, where to sell, and when to harvest.
"""

__version__ = "0.1.0"
