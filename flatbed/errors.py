"""Errors raised when a batch can't be conformed to a warehouse table schema."""

# SQLSTATE classes for data exceptions and integrity constraint violations.
_DATA_ERROR_CLASSES = ("22", "23")


class SchemaError(ValueError):
    """The batch can't be loaded with its current schema."""


class NameCollisionError(SchemaError):
    """Two different fields map to the same column name."""


class MissingFieldError(SchemaError):
    """A field required by a transform is missing."""


class UnsupportedTypeError(SchemaError):
    """A column's data type has no warehouse equivalent."""


class TypeConflictError(SchemaError):
    """The batch's values are incompatible with the type of an existing warehouse column."""


def format_error(reason: str, error: Exception) -> str:
    """Format an error for the log, stripping any trailing Java stack trace."""
    return f"{reason}: {type(error).__name__}: {error}".partition("\n\tat ")[0]


def is_data_error(error: Exception) -> bool:
    """Return whether a write was rejected for invalid data, which guarantees it didn't commit."""
    cause = getattr(error, "java_exception", None)
    while cause is not None:
        if (
            "getSQLState" in dir(cause)
            and (cause.getSQLState() or "")[:2] in _DATA_ERROR_CLASSES
        ):
            return True
        cause = cause.getCause()
    return any(
        f"SQLSTATE: {error_class}" in str(error) for error_class in _DATA_ERROR_CLASSES
    )
