"""Exceptions that a scheduler may need to handle separately."""


class MissingInputError(RuntimeError):
    """A required input is not available yet. Retry the job once it arrives."""
