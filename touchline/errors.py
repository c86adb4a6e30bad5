"""User-facing exceptions raised by jobs."""


class TouchlineError(Exception):
    """Base class for errors caused by invalid input rather than bugs."""


class SourceError(TouchlineError):
    """An input file, table or column is missing or has the wrong type."""


class MissingModelError(TouchlineError):
    """A model store, a model or its scaler cannot be found."""


class NotEnoughDataError(TouchlineError):
    """There are too few matches, or the classes are too imbalanced, for the requested split or fit."""
