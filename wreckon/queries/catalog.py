"""Registry of built-in queries, keyed by name."""

import inspect

from wreckon.queries import (
    analysis,
    cleaning,
    diagnosis,
    ingestion,
    modelling,
    operations,
    validation,
)

QUERIES = {
    name: function
    for module in (
        ingestion,
        diagnosis,
        cleaning,
        validation,
        analysis,
        modelling,
        operations,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
