"""Retail sales warehouse on Spark.

Ingests and cleans landed customer, product, order line, payment, supplier and
inventory feeds, models them as a star schema, checks their quality, and
reports on revenue, products, customers, payments and inventory. Everything is
DataFrame code that Spark plans and distributes.
"""

__version__ = "0.1.0"
