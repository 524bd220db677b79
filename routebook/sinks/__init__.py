"""Writers for worksheet CSV exports and Parquet tables."""
