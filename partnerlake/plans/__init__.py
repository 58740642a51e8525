"""The datasets of the partner-network warehouse, as functions of DataFrames."""
