"""DataFrame-to-DataFrame calculations."""
