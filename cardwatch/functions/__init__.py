"""Column expressions shared by the detectors."""
