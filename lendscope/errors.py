"""Application exceptions raised by jobs, as opposed to Spark or cluster failures."""


class LendscopeError(Exception):
    """Base class for all Lendscope exceptions."""


class MissingColumnsError(LendscopeError, ValueError):
    """An input is missing required columns."""


class UnreadableTableError(LendscopeError):
    """A source table is missing or cannot be opened."""


class TrainingDataError(LendscopeError, ValueError):
    """The input loans cannot be used to train a model."""


class NoModelError(LendscopeError, ValueError):
    """No bundle is published, or the bundle holds no model."""


class WriteConflictError(LendscopeError):
    """A write could not be committed and left the table unchanged."""


class ConfigurationError(LendscopeError):
    """A required Spark setting or command-line option is missing."""
