"""Rules and classifiers for filtering text by quality and toxicity."""
