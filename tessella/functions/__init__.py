"""Column expressions: text parsing, geometry measures, predicates, projections, SQL functions."""
