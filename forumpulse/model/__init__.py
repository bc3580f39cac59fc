"""The text classifier: TF-IDF features, training, scoring and evaluation."""
