"""cartwheel: nested e-commerce order analytics on Spark.

Orders arrive as rows holding a product array, a parallel quantity array and a
per-order price map.  The library flattens them into priced order lines, joins a
product catalog, and reports sales, data-quality findings, landed-file ingest
results, merges and basket statistics.  Every function is a lazy
``DataFrame -> DataFrame`` transformation built from Spark's own functions, so
Catalyst plans the work and nothing passes through the driver.
"""

__version__ = "0.1.0"
