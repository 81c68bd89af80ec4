"""DataFrame operators: pure transformations with no I/O and no actions."""
