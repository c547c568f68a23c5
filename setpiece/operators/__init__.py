"""Generic DataFrame operators: de-duplication, ordered sequences, ranking."""
