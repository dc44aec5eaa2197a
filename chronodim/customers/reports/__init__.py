"""Business reports and models on top of the dimensions."""
