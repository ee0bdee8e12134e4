"""DataFrame operators: features, histories, pairs, rollups and reports."""
