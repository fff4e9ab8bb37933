"""DataFrame -> DataFrame operators. None of them does I/O or reads the clock."""
