"""Analysis transformations that take sightings or DataFrames and return DataFrames."""
