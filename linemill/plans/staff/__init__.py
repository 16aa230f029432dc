"""Global salary sorts and salary statistics for staff files."""
