"""Reusable DataFrame operators: current-rating reduction, support filters,
top-k, relational division, arg-max per group, pair similarity, sketches,
graph components and upserts."""
