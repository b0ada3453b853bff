"""Ready-made analyses, one module per subject area; inputs are DataFrames."""
