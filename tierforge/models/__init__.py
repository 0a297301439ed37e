"""Machine learning models trained on the data layers."""
