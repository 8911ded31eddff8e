"""Column expressions shared by the operators; all run inside Spark's generated code."""
from transitflow.functions.json import leaf_struct, lenient_array, shape_of, to_bool, to_double, to_int
from transitflow.functions.tags import stop_node
from transitflow.functions.times import ntz

__all__ = [
    "lenient_array",
    "leaf_struct",
    "ntz",
    "shape_of",
    "stop_node",
    "to_bool",
    "to_double",
    "to_int",
]
