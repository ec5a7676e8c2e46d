"""Writers for the detector's outputs."""
