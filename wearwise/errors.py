"""Exceptions that abort a job."""


class WearwiseError(Exception):
    """Base class for deliberate job failures. The message tells the operator what to check."""


class ContractError(WearwiseError):
    """A table is missing columns or rows that a job requires."""


class IntegrityError(WearwiseError):
    """Stored output does not match its manifest or a recomputed result."""


class AlreadyPublishedError(WearwiseError):
    """Another writer has already published to the same path."""


class HoldoutAccessError(WearwiseError):
    """Holdout evaluation is unconfirmed, already completed, or reserved by an interrupted run."""


class BaselineGateError(WearwiseError):
    """No model beat the baseline, so none is available for evaluation or scoring."""
