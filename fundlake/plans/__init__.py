"""Composed plans: the warehouse layers, views, reports and measures."""
