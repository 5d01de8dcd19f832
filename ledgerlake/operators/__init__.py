"""DataFrame-to-DataFrame operators: cleaning, profiling, change detection,
spend analytics and graph grouping."""
