"""Schedule reports: call lists, audits and replanning."""
