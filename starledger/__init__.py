"""Spark pipelines for product rating histories and critical-review analytics from captured storefront pages."""
