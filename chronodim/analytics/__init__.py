"""Reports and models built on dimension history."""
