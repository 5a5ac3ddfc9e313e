"""DataFrame-to-DataFrame operators of the post pipeline."""
