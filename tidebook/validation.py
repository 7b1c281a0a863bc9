"""Job parameter validation, run before any work starts."""


def require_positive(**values: float) -> None:
    """Raise ``ValueError`` unless every keyword argument is greater than zero."""
    for name, value in values.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, got {value}")


def require_fraction(**values: float) -> None:
    """Raise ``ValueError`` unless every keyword argument is in the range (0, 1]."""
    for name, value in values.items():
        if not 0 < value <= 1:
            raise ValueError(f"{name} must be above 0 and at most 1, got {value}")
