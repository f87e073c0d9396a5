"""Sentiment classifiers: text preprocessing, training, evaluation, persistence and scoring."""
