"""Exceptions that jobs raise for expected failures."""


class TallyloomError(Exception):
    """Base class for the library's exceptions. The CLI reports them without a stack trace."""


class ConfigurationError(TallyloomError):
    """The Spark session is missing a required setting."""


class InputError(TallyloomError):
    """The input is missing or unsuitable for the requested operation."""


class ConsistencyCheckError(TallyloomError):
    """A job's consistency check failed, so its result was not published."""
