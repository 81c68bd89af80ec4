"""Order, delivery and loyalty analytics as Spark DataFrame jobs.

Raw feeds of a food-delivery business (ordered items, courier hand-overs,
recipes, ratings) and of a restaurant loyalty programme (purchases, menu,
members) are read with declared schemas, cleaned, and turned into reports.

Layout:

* ``sources``   - declared feed schemas, feed readers and the table store.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - pure ``DataFrame -> DataFrame`` transformations.
* ``plans``     - runnable jobs: read feeds from a folder, run operators,
                  write the tables a job owns, return the result.
* ``streaming`` - Structured Streaming jobs over the same feeds.
"""

__version__ = "0.1.0"
