"""Outcome model training and scoring. Tasks aggregate rows locally, so only partial sums and weights are transferred."""
