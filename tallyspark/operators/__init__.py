"""DataFrame -> DataFrame operators: cleaning, aggregation, statistics, models."""
