"""Linear algebra on small per-row matrices stored as arrays of arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def gauss_jordan_eliminate(
    matrix: Column, num_pivots: int, tolerance: Column
) -> Column:
    """Apply Gauss-Jordan elimination to the first ``num_pivots`` columns of a positive semi-definite matrix.

    Given the Gram matrix of the regressors followed by the response, the result has the least-squares
    coefficients in the last column and the residual sum of squares in the bottom-right entry. Returns
    null if a pivot does not exceed ``tolerance``, meaning the fit has no unique solution.
    """

    def eliminate_column(rows: Column, k: Column) -> Column:
        def reduce_row(row: Column, i: Column) -> Column:
            scaled_pivot_row = F.transform(rows[k], lambda entry: entry / rows[k][k])
            reduced_row = F.zip_with(
                row,
                scaled_pivot_row,
                lambda entry, pivot_entry: entry - row[k] * pivot_entry,
            )
            return F.when(i == k, scaled_pivot_row).otherwise(reduced_row)

        return F.when(rows[k][k] > tolerance, F.transform(rows, reduce_row))

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(num_pivots - 1)), matrix, eliminate_column
    )
