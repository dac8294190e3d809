"""Reports on casualties, trends, groups, alliances and locations."""
