"""DataFrame -> DataFrame operators: cleaning, parsing, aggregation, windows, alerts."""
