"""Operators that turn a raw text corpus into training data for language models.

Each operator selects only the columns it needs, so extra input columns cannot cause name collisions. `jobs` applies
the operators to stored tables. Nothing else in the library depends on this subpackage.
"""

from perturbspark import errors
from perturbspark.runtime import register_module_by_value

# Settings objects are serialised with tasks and reference these exceptions, so pickle the module by value.
register_module_by_value(errors.__name__)
