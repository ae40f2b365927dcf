"""Composed jobs: generic loads, purges, runs and publishing, and the jobs
over the order tables (``ferry.plans.orders``)."""
