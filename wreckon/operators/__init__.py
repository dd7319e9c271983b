"""Domain-agnostic DataFrame operators, parameterized by keys and columns.

All operators stay distributed under heavy key skew.
"""
