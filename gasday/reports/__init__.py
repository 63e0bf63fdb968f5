"""Reports built on the mart. Inputs are at daily grain: one row per market and day."""
