"""Exceptions raised by Holdfast jobs."""


class HoldfastError(Exception):
    """Base class for errors that a job operator can act on."""


class InputError(HoldfastError):
    """An input or setting is missing or has an invalid schema or format."""


class DataQualityError(HoldfastError):
    """A result failed its data quality checks and was not published."""


class ModelFitError(HoldfastError):
    """A model could not be fitted to the data."""
