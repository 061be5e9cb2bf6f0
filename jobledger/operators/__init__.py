"""Generic, skew-resistant DataFrame operators with no posting-specific logic."""
