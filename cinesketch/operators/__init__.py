"""DataFrame operators: cleaning, aggregation, similarity, recommendation, clustering."""
