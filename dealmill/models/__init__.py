"""Models trained on prices, recommendation lists and audiences."""
