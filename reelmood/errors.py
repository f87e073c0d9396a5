"""Exceptions and warnings raised by Reelmood jobs."""


class ReelmoodError(Exception):
    """Base class for Reelmood errors."""


class MissingLandingError(ReelmoodError):
    """The landing folder does not exist."""


class MissingTableError(ReelmoodError):
    """A table was read before any write to it had finished."""


class MissingModelError(ReelmoodError):
    """No saved classifier was found at the expected path."""


class RejectedLinesError(ReelmoodError):
    """Input lines were rejected during a strict load."""


class QualityError(ReelmoodError):
    """A data-quality check failed in a strict run."""


class NotConvergedWarning(UserWarning):
    """An iterative fit reached its iteration limit before converging."""
