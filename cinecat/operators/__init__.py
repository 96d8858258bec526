"""DataFrame-to-DataFrame operators over catalog tables."""
