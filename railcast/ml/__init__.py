"""Feature preprocessing, and training, evaluation and inference for MLlib random forests."""
