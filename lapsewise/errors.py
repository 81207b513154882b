"""Exceptions raised when a job's input is invalid or unusable."""


class InputError(ValueError):
    """A required table, column or value is missing or has the wrong type."""


class TrainingError(ValueError):
    """The training data contains only one class or has no usable features."""
