"""Jobs: each reads the source tables from a folder and returns one result DataFrame."""
