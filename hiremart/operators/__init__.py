"""Generic DataFrame operators, independent of the job posting domain."""
