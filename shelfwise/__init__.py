"""shelfwise: multi-store retail catalog analytics on Spark.

The library turns a store back office's catalog tables (inventory per item
and store, tax links, family lines, vendor price sheets and the store list)
into the monthly item report, the vendor price audit and the checks and
summaries built around them.  Every job is a composition of DataFrame
operations, so Spark plans, partitions and shuffles the work.
"""

from shelfwise.config import DEFAULT_AS_OF, REPORTED_STORES, Store

__all__ = ["DEFAULT_AS_OF", "REPORTED_STORES", "Store"]
