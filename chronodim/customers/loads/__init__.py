"""Jobs that load the stored dimensions, using the load time as the effective time."""
