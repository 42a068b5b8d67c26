"""Urine lab samples: statistics and diagnosis classifiers."""
