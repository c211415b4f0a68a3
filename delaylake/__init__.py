"""Transit-delay analytics on Spark.

The lake has four layers, each a plain DataFrame:

* decoded feeds: realtime feed messages decoded from landed payload files;
* bronze: one JSON envelope per poll, holding the poll's flattened stop records;
* silver: one row per poll x trip x stop update, partitioned by date;
* gold: one row per route with arrival-delay measures, published to a mart table.

Operators are ``DataFrame -> DataFrame`` functions that chain with ``df.transform``.
They never create or stop a session; paths, parameters and clocks are arguments.
"""

__all__ = ["schemas"]
