"""DataFrame-to-DataFrame operators of the audit, grouped by subject."""
