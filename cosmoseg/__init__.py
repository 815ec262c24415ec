"""cosmoseg: product segmentation and recommendation for a cosmetics catalogue, on Spark.

The library turns stored shop pages into typed product and review tables, builds one
feature row per product from its review summary, clusters the products into segments,
trains and compares classifiers that predict a segment, and recommends a product from
the segment that matches a shopper's survey answers. Every step is a DataFrame or
Spark ML job; see README.md for the module map.
"""

__version__ = "0.1.0"
