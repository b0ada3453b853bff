"""Stream consumers written once for batch and streaming DataFrames."""
