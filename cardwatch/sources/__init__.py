"""Readers for stored transactions, topic dumps, pane summaries and labels."""
