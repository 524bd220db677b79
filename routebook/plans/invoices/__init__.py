"""Invoice volumes, ledger reports, and anomalies that distort worksheet outcomes."""
