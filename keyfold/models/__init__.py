"""Models trained on purchase history, each stored with its accuracy on held-out data."""
