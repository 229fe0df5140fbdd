"""Reusable DataFrame operators shared by the domain jobs."""
