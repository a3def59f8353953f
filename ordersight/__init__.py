"""Marketplace order analytics on Spark.

Loads raw order, customer, seller, product, payment and review exports into
checked clean tables, builds one nested document per delivered order, reports
on delivery delays, review scores and seller performance, and trains a random
forest that predicts late deliveries. Every step is a DataFrame function that
Spark plans and distributes.
"""

__all__ = ["schemas"]
