"""Query plan helpers shared by the operators: lineage truncation, skew-safe joins, ranking and summary rows."""
