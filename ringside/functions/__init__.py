"""Column expressions shared by the jobs. Like Spark's built-in functions, they take columns or column names.

Columns are immutable, and building each subexpression takes several JVM calls. Modules therefore
cache the static expressions used by every micro-batch or by most models.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def struct_of(**fields: ColumnOrName) -> Column:
    """Build a struct from the named fields, preserving their order."""
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )
