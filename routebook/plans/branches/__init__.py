"""Jobs for franchise branches, each of which has its own raw files and customer IDs."""
