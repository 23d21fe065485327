"""Dry-run reports that show the impact of policies, schedules and requests without changing data."""
