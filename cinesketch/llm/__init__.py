"""Text, vector and corpus operators for preparing language-model training data."""
