"""Developer salaries: loading, statistics and regression."""
