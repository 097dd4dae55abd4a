"""Row-level column expressions that do not trigger a shuffle."""
