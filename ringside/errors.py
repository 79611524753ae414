"""Application errors raised by jobs, as distinct from Spark or file system failures."""


class RingsideError(Exception):
    """Base error for a job that rejects its input or cannot meet one of its guarantees."""


class InvalidScopeError(RingsideError, ValueError):
    """A namespace is malformed."""


class NoFacts(RingsideError):
    """The selected namespace or run contains no facts."""


class CorruptArchiveError(RingsideError):
    """An archive is outside its root directory or no longer matches its manifest."""


class InvalidReplayTargetError(RingsideError):
    """The replay target is not a new, isolated namespace."""


class ChecksFailed(RingsideError):
    """A data test or acceptance check failed."""


class StepRefused(RingsideError):
    """A maintenance step was requested before its dependencies completed."""


class ConcurrentWriteError(RingsideError):
    """A concurrent job rewrote the same table files first. The write can be retried."""
