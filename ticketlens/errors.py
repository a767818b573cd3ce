"""Exceptions for expected job failures, with user-facing messages."""


class TicketLensError(Exception):
    """Base class for ticketlens exceptions."""


class MissingDataset(TicketLensError, FileNotFoundError):
    """Raised when a required dataset does not exist."""


class ModelUnavailable(TicketLensError):
    """Raised when a model has not been saved or its files cannot be read."""


class ModelMismatch(TicketLensError):
    """Raised when a saved model was trained for a different task or different inputs."""


class UnreadableFile(TicketLensError):
    """Raised when a file that must be read in full is corrupt or does not match its schema."""


class NotEnoughExamples(TicketLensError, ValueError):
    """Raised when there are too few examples to train or evaluate a model."""
