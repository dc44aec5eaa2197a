"""Detection of near-duplicate texts and vectors, and of passages repeated across texts."""
