"""The log of planned visits and the reports derived from it."""
