"""Reusable DataFrame transformations shared by the jobs.

Each one assumes skewed data, where a single customer, territory or invoice number may account for a
third of all rows, and documents how it avoids processing that hot key in a single task.
"""
