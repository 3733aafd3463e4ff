"""Exceptions for fatal job errors."""


class ConfigurationError(ValueError):
    """A job cannot start with the options or settings it was given."""


class MissingOptionError(ConfigurationError):
    """A required option is missing."""

    def __init__(self, *alternatives: str):
        super().__init__(f"missing required option: {' or '.join(alternatives)}")


class UndeclaredTableError(ConfigurationError):
    """The requested table has no declared fields."""


class RegistryError(RuntimeError):
    """The schema registry is unreachable or lists no schemas."""


class UnreadableFrameError(RuntimeError):
    """A job in strict mode encountered a frame that it cannot decode."""

    def __init__(self, reason: str, topic: str, partition_no: int, offset_no: int):
        location = f"{topic}, partition {partition_no}, offset {offset_no}"
        super().__init__(f"unreadable frame ({reason}) in {location}")
