"""Row filters with pushable literal bounds, day calendars, day verdicts and
skew-safe joins."""
