"""Spark SQL fragments for arrays. Helpers take and return SQL expression strings."""


def array_slice(array: str, start: str | int, stop: str | int) -> str:
    """Slice an array to the zero-based range ``[start, stop)``, clipped to its bounds."""
    clipped_start = f"greatest({start}, 0)"
    return f"slice({array}, {clipped_start} + 1, greatest({stop} - {clipped_start}, 0))"


def total(array: str) -> str:
    """Sum the elements of an array in index order."""
    return f"aggregate({array}, 0D, (subtotal, term) -> subtotal + term)"


def dot_product(left: str, right: str) -> str:
    """Compute the dot product of two equal-length arrays."""
    return total(
        f"zip_with({left}, {right}, (left_item, right_item) -> left_item * right_item)"
    )


def evaluate_once(**columns: str) -> str:
    """Wrap expensive ``columns`` in a single-row generator so they are evaluated only once.

    Catalyst inlines projected expressions into the filters and lambdas that reference them, and
    the duplication compounds with each chained step. It does not inline a generator's expressions.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return f"inline(array(struct({fields})))"
