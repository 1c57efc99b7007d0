"""Column helpers shared by every job: IEEE arithmetic, quantiles, ranking."""
