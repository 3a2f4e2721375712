"""User-facing exceptions for actionable job failures."""


class DocklineError(Exception):
    """Base exception. The message describes the problem and how to resolve it."""


class MissingInputError(DocklineError, FileNotFoundError):
    """An input folder, warehouse, snapshot or model does not exist."""


class ConstraintError(DocklineError):
    """Newly written tables violate a key constraint and were not published."""


class ConcurrentPublishError(DocklineError):
    """Another run published to the same folder while this one was in progress."""


class UnknownViewError(DocklineError, ValueError):
    """No KPI view has the requested name."""


class MissingClassError(DocklineError, ValueError):
    """The training data is empty or contains only one class (late or not late)."""


class StaleModelError(DocklineError):
    """The warehouse no longer contains the rows that a model was tested on."""
