"""Read-only market, ranking, rating and company reports."""
