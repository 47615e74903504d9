"""Reusable DataFrame operators: aggregates, ranking, sessions, sketches, pairs, graph ranking."""
