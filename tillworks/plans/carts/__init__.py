"""Cart size analysis, from exploratory statistics to saved models."""
