"""The only exception that jobs raise intentionally."""


class Refused(ValueError):
    """Raised when a request fails validation, before anything is written.

    ``status`` is a short error code such as ``unknown_column``. Jobs that process multiple requests
    record it and continue with the next request.
    """

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status
