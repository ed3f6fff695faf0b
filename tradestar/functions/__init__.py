"""Column expressions used by the cleaning and modelling steps."""
