"""Current-state and point-in-time queries on the dimensions."""
