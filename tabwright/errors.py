"""Exceptions raised by tabwright jobs."""


class MissingInputError(ValueError):
    """Raised when a job's required rows, files or model are missing."""


class ValidationError(ValueError):
    """Raised when a table fails a validation check that the next step depends on."""


class TooLargeError(ValueError):
    """Raised when a size limit is exceeded, such as the maximum number of one-hot levels."""


class ConvergenceError(RuntimeError):
    """Raised when a fit fails to converge and produces no usable model."""
