"""Loan default model: features, training, evaluation, publishing and scoring."""
