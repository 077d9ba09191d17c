"""DataFrame-to-DataFrame operators: edges, graph reach, text, relational helpers and skew handling."""
