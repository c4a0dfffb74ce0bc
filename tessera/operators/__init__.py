"""DataFrame operators: graph, sparse linear algebra, statistics, sketches, ranking."""
