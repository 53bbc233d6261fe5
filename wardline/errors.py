"""Errors that stop a job before it can produce a wrong or unsafe result."""


class WardlineError(Exception):
    """Base class of the library's errors."""


class InputError(WardlineError):
    """An input table, file or setting is invalid."""


class IntegrityError(WardlineError):
    """A result violates a key, not-null or one-to-one constraint."""


class UnmappedPatientError(WardlineError):
    """A patient has no study ID, and the caller disabled withholding of unmapped patients."""


class ConvergenceError(WardlineError):
    """An iterative fit did not converge within its iteration limit."""


class StorageError(WardlineError):
    """A folder or stored table is missing, or is a write target the library does not own."""
