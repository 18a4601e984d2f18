"""Pure ``Column -> Column`` helpers used by the pipelines."""
