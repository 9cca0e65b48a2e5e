"""Seller-facing marketplace analytics on Spark.

The package turns raw marketplace exports (orders, line items, payments,
reviews, products, sellers, customers, geolocation and category
translations) into a star schema, monthly merchant benchmarks against the
median peer, payment-method mix, weekly category sales and four-week sales
forecasts, guarded by data-quality checks.

Every model is a function from DataFrames to a DataFrame, so a whole
refresh is one lazily composed plan that Catalyst optimises end to end.
"""

__version__ = "0.1.0"
