"""DataFrame operators shared across jobs. None of them reads or writes a data layer."""
