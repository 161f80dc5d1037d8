"""Reusable DataFrame operators of the affordability jobs."""
