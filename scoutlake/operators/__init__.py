"""DataFrame -> DataFrame operators: cleaning, bounds, grouping, ranking and profiling."""
