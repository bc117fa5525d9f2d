"""DataFrame -> DataFrame operators: cleaning, metrics, quality, profiling, views."""
