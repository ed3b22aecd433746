"""Error metrics. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import literal

EPSILON = 1e-9


def rmse_sql(actual: str, predicted: str, condition: str | None = None) -> str:
    """Build the SQL for :func:`rmse`, optionally restricted to rows matching ``condition``."""
    squared_error = f"coalesce(pow(double({actual}) - ({predicted}), 2), double('NaN'))"
    if condition is not None:
        squared_error = f"IF({condition}, {squared_error}, NULL)"
    return f"nanvl(sqrt(avg({squared_error})), NULL)"


def rmse(actual: str, predicted: str) -> Column:
    """Compute the root mean squared error, or null if any row has a missing value.

    A plain ``avg`` would skip rows the model cannot predict and overstate its accuracy.
    """
    return F.expr(rmse_sql(actual, predicted))


def denoised(value: str, name: str | None = None) -> Column:
    """Replace near-zero floating-point noise in ``value`` with 0, aliased as ``name`` if given."""
    return F.expr(
        f"IF(abs({value}) < {literal(EPSILON)}, 0D, {value}) AS {name or value}"
    )
