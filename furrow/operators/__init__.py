"""Reusable DataFrame operators of the farm reports."""
