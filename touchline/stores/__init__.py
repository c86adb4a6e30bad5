"""Storage for models, scalers and evaluations, keyed by name."""
