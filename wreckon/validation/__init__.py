"""Independent validation of a dataset, read as raw strings, against the data quality contract.

The validator never modifies data and imports no cleaning logic, including parsers. It parses
values and recomputes expected results independently, so shared code cannot mask a cleaning bug.
"""
