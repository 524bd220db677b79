"""Jobs for the daily worksheet and the reports derived from it."""
