"""The film job composed from the operators: infoboxes, catalog, reconciliation, ratings, loads."""
