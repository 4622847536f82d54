"""tillflow: a Spark-native nightly retail sales pipeline.

It loads a product master, a store expense ledger and point-of-sale (POS)
exports; builds a deduplicated, product-resolved sales fact; logs
data-quality findings; and produces daily, monthly and forecast reports.
Every job is a DataFrame transformation built from Spark built-ins, with
exact decimal arithmetic for money.
"""
