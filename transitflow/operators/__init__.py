"""DataFrame-to-DataFrame operators of the transit pipeline."""
