"""An optimizer barrier that prevents repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def once(expression: Column) -> Column:
    """Wrap `expression` so it is evaluated once per row, however often the new column is referenced.

    Catalyst would otherwise inline an expensive expression into every filter and projection that
    references it. It does not inline through a generator, and this one yields exactly one row.
    """
    return explode(array(expression))
