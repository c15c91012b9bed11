"""Numeric column expressions that safely handle empty groups, missing values and division by zero."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each label to inclusive (low, high) bounds. An upper bound of None means unbounded.
Ranges = Mapping[str, tuple[int, int | None]]


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def aliased_columns(**expressions: Column | str) -> list[Column]:
    """Alias each Column or SQL expression string with its keyword name."""
    return [
        (
            F.expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, because Spark sorts NaN above every number and propagates it through sums."""
    return F.nanvl(value, F.lit(None).cast("double"))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage (0 to 100), or null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_div(dividend: Column | str, divisor: Column | str) -> Column:
    """Floor-divide an integer by a positive divisor. The result stays exact beyond double precision."""
    return F.call_function(
        "div", as_column(dividend) - F.pmod(dividend, divisor), as_column(divisor)
    )


def divide_half_even(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Divide two counts and round half to even. Uses integer arithmetic, as doubles would round ties incorrectly."""
    scaled = dividend * 10**decimals
    quotient = floor_div(scaled, divisor)
    should_round_up = F.pmod(scaled, divisor) * 2 + F.pmod(quotient, 2) > divisor
    return (quotient + flag(should_round_up)) / 10**decimals


def std_from_sums(count: str, sum_x: str, sum_xx: str) -> Column:
    """Compute the sample standard deviation from count, sum and sum-of-squares columns."""
    scaled_sum_xx = f"double({count}) * {sum_xx}"
    numerator = f"({scaled_sum_xx} - {sum_x} * {sum_x})"
    # Identical values can leave a floating-point error, which the square root would amplify.
    return F.expr(
        f"sqrt(try_divide(if({numerator} > {scaled_sum_xx} * 1e-14, {numerator}, 0), {count} * ({count} - 1D)))"
    )


def slope_from_sums(
    count: str, sum_x: str, sum_y: str, sum_xx: str, sum_xy: str
) -> Column:
    """Compute the least-squares slope from columns holding the count and the sums of x, y, x*x and x*y."""
    count = f"double({count})"
    sum_x = f"double({sum_x})"
    return F.expr(
        f"try_divide({count} * {sum_xy} - {sum_x} * {sum_y}, {count} * {sum_xx} - {sum_x} * {sum_x})"
    )


def range_conditions(value: Column | str, ranges: Ranges) -> dict[str, Column]:
    """Map each label to a predicate that checks whether the value is in its range."""
    value = as_column(value)
    return {
        label: value >= low if high is None else value.between(low, high)
        for label, (low, high) in ranges.items()
    }


def range_label(value: Column | str, ranges: Ranges) -> Column:
    """Return the label of the first range containing the value, or null if none matches."""
    return F.coalesce(
        *(
            F.when(in_range, label)
            for label, in_range in range_conditions(value, ranges).items()
        )
    )


def bucket_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based index of the value's right-closed bucket, or null for a null value."""
    return sum((value > edge).cast("int") for edge in edges)
