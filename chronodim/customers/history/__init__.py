"""Jobs that build and maintain event-time history."""
