"""Reports on the reasons given in no-sale surveys."""
