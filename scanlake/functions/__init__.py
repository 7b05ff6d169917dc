"""Column-expression builders: payload reads, parsing rules, normalisation."""
