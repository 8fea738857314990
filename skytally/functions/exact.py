"""Fixed-point statistics that round only once and avoid accumulating floating-point error.

Measures are scaled to integer hundredths. Their sums are exact, so results are independent of
partitioning and rounding ties are detected reliably. Spark's built-in decimal `avg` rounds to six
places first, and its decimal `sum` of a measure overflows at about 10^11 rows.
"""

# Products are summed as two 64-bit limbs in this base, which is exact for trillions of rows and
# much cheaper per row than a 38-digit decimal.
LIMB_BASE = 2**18


def to_wide_decimal(number: str) -> str:
    """Cast an integer to DECIMAL(38, 0), for products that would overflow 64 bits."""
    return f"CAST({number} AS DECIMAL(38, 0))"


def to_hundredths(measure: str) -> str:
    """Scale a measure with at most two decimal places to integer hundredths."""
    return f"bigint({measure} * 100)"


def rounded_ratio(total: str, count: str) -> str:
    """Compute `ratio` to two decimals, rounding half away from zero; null if `count` is 0."""
    rounding_offset = f"IF(({total}) < 0, -abs({count}), abs({count}))"
    return f"((2 * ({total}) + {rounding_offset}) DIV nullif(2 * ({count}), 0) / 100)"


def ratio(total: str, count: str) -> str:
    """Convert `total` from hundredths and divide by `count`, unrounded; null if `count` is 0."""
    return f"try_divide(double({total}), 100 * double({count}))"


def percentage(part: str, total: str) -> str:
    """Compute `part` as a percentage of `total` to two decimals, rounding half away from zero."""
    return rounded_ratio(f"10000 * {to_wide_decimal(part)}", total)


def difference_of_means(
    total_a: str, count_a: str, total_b: str, count_b: str
) -> tuple[str, str]:
    """Return mean(a) - mean(b) as (numerator, denominator), for `ratio` or `rounded_ratio`."""
    return (
        f"({to_wide_decimal(total_a)} * {count_b} - {to_wide_decimal(total_b)} * {count_a})",
        f"({to_wide_decimal(count_a)} * {count_b})",
    )


def scaled_covariance(count: str, sum_x: str, sum_y: str, sum_xy: str) -> str:
    """Compute the population covariance of x and y from their sums, scaled by `count` squared."""
    return f"({count} * {sum_xy} - {to_wide_decimal(sum_x)} * {sum_y})"


def stddev_from_sums(
    count: str, total: str, sum_squares: str, *, rounded: bool = False
) -> str:
    """Compute the sample standard deviation from sums of hundredths; null if `count` is below 2."""
    denominator = f"double({count}) * ({count} - 1)"
    stddev = f"sqrt(try_divide(double({scaled_covariance(count, total, total, sum_squares)}), {denominator}))"
    return f"(floor({stddev} + 0.5D) / 100)" if rounded else f"({stddev} / 100)"


def sum_hundredths(measure: str) -> str:
    """Aggregate a measure to its sum, in hundredths."""
    return f"sum({to_hundredths(measure)})"


def sum_of_products(x: str, y: str) -> str:
    """Aggregate two integer expressions to the exact sum of their products."""
    return f"({to_wide_decimal(f'sum({x} * {y} DIV {LIMB_BASE})')} * {LIMB_BASE} + sum({x} * {y} % {LIMB_BASE}))"


def mean(measure: str) -> str:
    """Aggregate a measure to its unrounded mean."""
    return ratio(sum_hundredths(measure), "count(*)")


def rounded_mean(measure: str) -> str:
    """Aggregate a measure to its mean, rounded half away from zero to two decimals."""
    return rounded_ratio(sum_hundredths(measure), "count(*)")


def sample_stddev(measure: str, *, rounded: bool = False) -> str:
    """Aggregate a measure to its sample standard deviation; exactly 0 for identical values."""
    scaled_value = to_hundredths(measure)
    sum_squares = sum_of_products(scaled_value, scaled_value)
    return stddev_from_sums(
        "count(*)", sum_hundredths(measure), sum_squares, rounded=rounded
    )


def highest(measure: str) -> str:
    """Aggregate a measure to its maximum, as a double."""
    return f"double(max({measure}))"


def lowest(measure: str) -> str:
    """Aggregate a measure to its minimum, as a double."""
    return f"double(min({measure}))"


def value_range(measure: str) -> str:
    """Aggregate a measure to its range (max - min), as a double."""
    return f"double(max({measure}) - min({measure}))"


def two_decimals_text(number: str) -> str:
    """Format a number with exactly two decimal places, e.g. `-0.50`."""
    return f"string(CAST({number} AS DECIMAL(18, 2)))"
