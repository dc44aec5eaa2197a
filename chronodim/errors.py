"""Exceptions raised by loads and reads."""


class ChronodimError(Exception):
    """Base class for all chronodim exceptions."""


class DataCheckFailed(ChronodimError):
    """Raised when rows violate a declared constraint, such as a unique or non-null key."""


class SchemaDrift(ChronodimError):
    """Raised when incoming columns or types differ from the table's declared schema."""


class RunOutOfOrder(ChronodimError):
    """Raised when a run predates the last committed run, or a concurrent writer commits first."""


class OutsideRetention(ChronodimError):
    """Raised when a read requests a timestamp older than the retention period."""
