"""DataFrame operators: reports, text statistics, topics, entities."""
