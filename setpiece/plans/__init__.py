"""Football analyses composed from the operators and column functions."""
