"""Accident severity analysis: association tests, frequent pattern mining and decision trees."""
