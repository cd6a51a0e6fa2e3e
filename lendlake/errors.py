"""Failures that an operator of the warehouse can act on."""


class LendlakeError(Exception):
    """Base of every error raised by this library."""


class ConfigurationError(LendlakeError):
    """The session or the arguments of a job are unusable."""


class InputError(LendlakeError):
    """An input table is missing, empty or not shaped as declared."""


class LoadRejectedError(LendlakeError):
    """A load would leave the warehouse in a bad state, so nothing was published."""


class ConcurrentPublishError(LendlakeError):
    """Another job published first. Running the job again builds on that release."""


class RowCountMismatchError(LendlakeError):
    """A refilled database table keeps holding more or fewer rows than were sent. Something else may write to it."""
