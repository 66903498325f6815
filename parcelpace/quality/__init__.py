"""Data quality checks that report source data errors and the rows removed by cleaning."""
