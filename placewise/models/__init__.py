"""Model training, evaluation, explainability and feature selection."""
