"""Validate required settings before a job starts."""


class MissingSettingsError(ValueError):
    """Raised for unset or empty settings. Reports their names, never their values."""


def require_settings(**settings: object) -> None:
    """Raise `MissingSettingsError` if any of the values is unset or empty."""
    missing = [name for name, value in settings.items() if not value]
    if missing:
        raise MissingSettingsError(f"missing settings: {', '.join(missing)}")
