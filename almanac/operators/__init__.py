"""DataFrame-to-DataFrame operators over readings and their summaries."""
