"""Tables shared by the steps of one job."""

from fieldaudit.sources.sinks import stored

__all__ = ["stored"]
