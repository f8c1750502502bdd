"""Grocery basket and repeat-purchase analytics on Spark.

Raw order, order-line and catalog tables are staged, enriched and rolled up
into order, product and user marts; reports answer when and what customers
reorder; quality checks validate sources and marts; stream jobs ingest the
order event feed.  Everything is a DataFrame transformation.
"""
